"""CLI entry point for `python -m cohortree` and `spark-submit`."""

from cohortree.cli import main

if __name__ == "__main__":
    main()

"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from cohortree.clustering.linkage import Linkage
from cohortree.panel import CLUSTERED_YEARS, GROUP_YEARS, REPORTED_YEARS
from cohortree.plans import (
    auditing,
    clustering,
    end_to_end,
    preparation,
    reporting,
    validation,
)
from cohortree.plans.reporting import Atlas
from cohortree.plans.revising import PanelStore
from cohortree.queries.catalogue import discover_queries
from cohortree.session import build_session
from cohortree.sources import tables
from cohortree.sources.text_files import is_parquet_table
from cohortree.streaming import figures, panels
from cohortree.streaming.job import read_parquet_stream

Command = Callable[[SparkSession, argparse.Namespace], None]

STREAMS = {
    "ingest-lines": (panels.ingest_lines, tables.LINES_SCHEMA),
    "assign-clusters": (panels.assign_clusters, tables.PANEL),
    "live-clusters": (panels.live_clusters, tables.PANEL),
    "latest-figures": (figures.latest_figures, tables.UPDATES_SCHEMA),
    "live-panel": (figures.live_panel, tables.UPDATES_SCHEMA),
    "filled-series": (figures.filled_series, tables.UPDATES_SCHEMA),
    "feed-quality": (figures.feed_quality, tables.UPDATES_SCHEMA),
}

_ATLAS_HELP = (
    "folder with the tables country_registry, country_aliases and world_shapes"
)


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Account for every line of some raw wide or panel CSV files, and quarantine the damaged ones."""
    auditing.run_audit(spark, args.input, args.output)


def prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a wide CO2 and a wide GDP file into a gap-filled panel."""
    registry = spark.read.parquet(args.registry) if args.registry else None
    preparation.run_preparation(
        spark, args.co2, args.gdp, args.output, registry, args.within_country
    )


def prepare_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare the panel from a folder of co2_*.csv and gdp_*.csv files whose years differ."""
    preparation.run_preparation_from_files(spark, args.input, args.output)


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a Parquet panel into accepted and quarantined rows."""
    validation.run_validation(spark.read.parquet(args.input), args.output)


def cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster each year of a panel CSV and replace the yearly result folders."""
    clustering.run_clustering(spark, args.input, args.output, args.years, args.linkage)


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continue an interrupted `cluster`: do only the years without a finished folder. Also takes a Parquet panel."""
    if (
        is_parquet_table(args.input)
        and "row_id" in (panel := spark.read.parquet(args.input)).columns
    ):
        clustering.resume_clustering(
            panel, args.output, args.years, linkage=args.linkage
        )
    else:
        clustering.run_clustering(
            spark, args.input, args.output, args.years, args.linkage, resume=True
        )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn yearly result folders into scatter series and, given an atlas, map layers."""
    reporting.run_scatter_report(
        spark, args.results, f"{args.output}/scatter", args.years
    )
    if args.atlas:
        reporting.run_map_report(
            spark,
            args.results,
            Atlas.read(spark, args.atlas),
            f"{args.output}/map",
            args.years,
        )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare, cluster and report in one go. Without an atlas, groups of countries stay in and there is no map."""
    if args.atlas:
        atlas = Atlas.read(spark, args.atlas)
        end_to_end.run_for_countries(
            spark, args.co2, args.gdp, atlas, args.output, args.years or CLUSTERED_YEARS
        )
    else:
        end_to_end.run_with_groups(
            spark, args.co2, args.gdp, args.output, args.years or GROUP_YEARS
        )


def revise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet feed of updates into a stored panel and cluster the years that it names again."""
    store = PanelStore(spark, args.store)
    if args.load:
        store.load(spark.read.parquet(args.load))
    years = store.upsert(spark.read.parquet(args.updates))
    store.recluster(args.run_no, None if args.load else years)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    build_job, schema = STREAMS[args.job]
    if build_job is panels.assign_clusters:
        if not args.saved:
            raise SystemExit("assign-clusters needs --saved")
        build_job = partial(build_job, saved_results=spark.read.parquet(args.saved))
    job = build_job(read_parquet_stream(spark, args.inbox, schema), args.output)
    if args.every:
        job.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.drain()
    if args.snapshot:
        job.read().write.parquet(args.snapshot)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of the standard tables and write its result to a new Parquet folder."""
    discover_queries()[args.name](spark, args.tables).write.parquet(args.output)


def year_range(text: str) -> range:
    """The years from FIRST-LAST, both included."""
    first, last = text.split("-")
    return range(int(first), int(last) + 1)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Its result holds the function to run as `command`."""
    parser = argparse.ArgumentParser(
        prog="cohortree", description="Prepare and cluster CO2 and GDP panels on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *locations: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for location in locations:
            sub.add_argument(location, help="path or URI")
        return sub

    def with_years(
        sub: argparse.ArgumentParser, default: range | None
    ) -> argparse.ArgumentParser:
        sub.add_argument(
            "--years", type=year_range, default=default, metavar="FIRST-LAST"
        )
        return sub

    add(audit, "input", "output")
    sub = add(prepare, "co2", "gdp", "output")
    sub.add_argument(
        "--registry",
        help="Parquet table of recognised countries; without it groups stay in",
    )
    sub.add_argument(
        "--within-country",
        action="store_true",
        help="fill gaps only from a country's own years",
    )
    add(prepare_files, "input", "output")
    add(validate, "input", "output")
    for command in (cluster, resume):
        sub = with_years(add(command, "input", "output"), CLUSTERED_YEARS)
        sub.add_argument(
            "--linkage", type=Linkage, choices=list(Linkage), default=Linkage.UNION
        )
    with_years(add(report, "results", "output"), REPORTED_YEARS).add_argument(
        "--atlas", help=_ATLAS_HELP
    )
    with_years(add(run, "co2", "gdp", "output"), None).add_argument(
        "--atlas", help=_ATLAS_HELP
    )
    sub = add(revise, "updates", "store")
    sub.add_argument(
        "--load", metavar="PANEL", help="start the store afresh from this Parquet panel"
    )
    sub.add_argument(
        "--run-no",
        type=int,
        required=True,
        help="recorded in the result rows that this run writes",
    )
    sub = add(stream, "inbox", "output")
    sub.add_argument("--job", choices=STREAMS, required=True)
    sub.add_argument(
        "--saved", help="Parquet table of labelled results, for assign-clusters"
    )
    sub.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '5 minutes'; otherwise stop when done",
    )
    sub.add_argument(
        "--snapshot",
        help="when done, also write the job's current table to this new Parquet folder",
    )
    sub = add(query, "tables", "output")
    sub.add_argument(
        "--name", choices=discover_queries(), required=True, metavar="NAME"
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {function.__doc__}"
        for name, function in discover_queries().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cohortree").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)

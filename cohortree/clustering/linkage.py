"""Linkage criteria that define the cost of merging two clusters."""

from enum import StrEnum


class Linkage(StrEnum):
    """Merge cost criterion. SSE is the sum of squared distances from a cluster's points to its centroid.

    Both criteria are reducible: merging with a combined cluster never costs less than merging with the
    cheaper of its parts. Mutual nearest neighbours are therefore guaranteed to merge regardless of other
    merges, which allows tasks to merge clusters in parallel.
    """

    UNION = "union"
    """The SSE of the merged cluster. Favours clusters of similar spread."""

    INCREASE = "increase"
    """The increase in SSE caused by the merge (Ward's minimum-variance criterion)."""

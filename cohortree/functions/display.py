"""Colours and captions for charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSS colour names for cluster labels 0 to 9.
PALETTE = (
    "firebrick",
    "darkcyan",
    "goldenrod",
    "deepskyblue",
    "orchid",
    "limegreen",
    "lightpink",
    "black",
    "orange",
    "green",
)
BASE_COLOUR = "white"


def cluster_colour(label: Column) -> Column:
    """Return the colour for a cluster label. The palette repeats when a year has more clusters than colours."""
    return F.get(F.lit(list(PALETTE)), F.pmod(label, F.lit(len(PALETTE))))


def period_caption(year: Column, cluster_count: Column) -> Column:
    """Format the chart title for a year."""
    return F.format_string("YEAR: %s - CLUSTER: %s", year, cluster_count)

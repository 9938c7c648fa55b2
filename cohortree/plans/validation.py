"""Validation job: split a panel into rows that are valid for clustering and rows to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortree.operators.quality import with_rejection_reason
from cohortree.scratch import staging_scope
from cohortree.sources.text_files import write_report


def run_validation(panel_df: DataFrame, output_path: str) -> DataFrame:
    """Write the `accepted` rows, the `quarantine` and a `reasons` report under `output_path`; return the quarantined rows."""
    with staging_scope():
        validated_df = with_rejection_reason(panel_df)
        validated_df.filter("reason IS NULL").drop("reason").write.parquet(
            f"{output_path}/accepted", "overwrite"
        )
        validated_df.filter("reason IS NOT NULL").write.parquet(
            f"{output_path}/quarantine", "overwrite"
        )
    quarantine_df = panel_df.sparkSession.read.schema(validated_df.schema).parquet(
        f"{output_path}/quarantine"
    )
    write_report(quarantine_df.groupBy("reason").count(), f"{output_path}/reasons")
    return quarantine_df

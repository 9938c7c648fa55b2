"""Tests for streaming job state across micro-batches, restarts and crashes."""

from datetime import UTC, datetime
from math import nan

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortree.cli import main
from cohortree.sources import revised
from cohortree.sources.partitioned import PartitionedTable
from cohortree.sources.tables import LINES_SCHEMA, PANEL, RESULTS_SCHEMA, UPDATES_SCHEMA
from cohortree.streaming import figures, panels
from cohortree.streaming.job import read_parquet_stream
from tests.support import assert_same_rows, get_file_mtimes, make_df


def update(update_id, year, amount, indicator="co2", withdrawn=False):
    """Build an update row for country "A", using `update_id` as its publication day in January 2022."""
    published_at = datetime(2022, 1, update_id, tzinfo=UTC)
    return (
        update_id,
        "A",
        indicator,
        year,
        amount,
        withdrawn,
        published_at,
        published_at,
        None,
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input rows, restarts the job, runs it to completion and reads its output."""

    def append_and_run(build_job, rows, schema=UPDATES_SCHEMA):
        make_df(spark, rows, schema).write.parquet(f"{tmp_path}/inbox", "append")
        job = build_job(
            read_parquet_stream(spark, f"{tmp_path}/inbox", schema), str(tmp_path)
        )
        job.drain()
        return job.read()

    return append_and_run


def test_stale_update_does_not_restore_withdrawn_figure(deliver):
    assert deliver(figures.latest_figures, [update(2, 1990, 5.0)]).count() == 1
    assert (
        deliver(figures.latest_figures, [update(3, 1990, 5.0, withdrawn=True)]).count()
        == 0
    )
    assert (
        deliver(
            figures.latest_figures, [update(1, 1990, 4.0), update(2, 1990, 5.0)]
        ).count()
        == 0
    )


def test_joined_row_requires_both_indicators_and_can_be_retracted(deliver):
    assert deliver(figures.live_panel, [update(1, 1990, 5.0)]).count() == 0
    joined_df = deliver(figures.live_panel, [update(2, 1990, 3e4, "gdp")])
    assert_same_rows(joined_df, [("A", 1990, 5.0, 3.0, datetime(2022, 1, 2))])
    assert deliver(figures.live_panel, [update(3, 1990, 0.0)]).count() == 0


def test_forward_fill_updates_when_donor_year_changes(deliver):
    def run_forward_fill(*rows):
        return deliver(figures.filled_series, rows).select(
            "year", "amount", "donor_year"
        )

    assert_same_rows(run_forward_fill(update(1, 1992, nan)), [(1992, None, None)])
    assert_same_rows(
        run_forward_fill(update(2, 1990, 1.0), update(3, 1991, 2.0)),
        [(1990, 1.0, 1990), (1991, 2.0, 1991), (1992, 2.0, 1991)],
    )
    assert_same_rows(
        run_forward_fill(update(4, 1991, 0.0)), [(1990, 1.0, 1990), (1992, 1.0, 1990)]
    )


def test_replayed_updates_are_deduplicated_after_restart(deliver):
    deliver(figures.feed_quality, [update(1, 1990, 0.0)] * 3)
    counts_df = deliver(
        figures.feed_quality, [update(1, 1990, 0.0), update(2, 1990, None)]
    )
    assert_same_rows(
        counts_df.select("n_updates", "n_missing", "n_zero"), [(1, 0, 1), (1, 1, 0)]
    )


def test_crash_during_partition_overwrite_loses_no_data(deliver, monkeypatch):
    monkeypatch.setattr(revised, "BATCHES_PER_CYCLE", 2)
    for _ in range(3):
        deliver(figures.latest_figures, [update(1, 1990, 1.0)])
    original_replace = PartitionedTable.replace

    def crash_after_deleting(table, partitions, df):
        original_replace(table, partitions, df.limit(0))
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(PartitionedTable, "replace", crash_after_deleting)
        deliver(figures.latest_figures, [update(2, 1990, 2.0, "gdp")])
    recovered_df = deliver(figures.latest_figures, [update(3, 1991, 3.0)])
    assert_same_rows(recovered_df.select("amount"), [(1.0,), (2.0,), (3.0,)])


def test_batch_writes_only_affected_series(deliver, tmp_path):
    def make_country_update(country, update_id, year):
        return update_id, str(country), *update(update_id, year, float(update_id))[2:]

    deliver(
        figures.filled_series,
        [
            make_country_update(i, 1, year)
            for i in range(1000)
            for year in range(1990, 2010)
        ],
    )
    mtimes_before = get_file_mtimes(tmp_path / "table")
    current_df = deliver(
        figures.filled_series, [make_country_update(i, 2, 1990 + i) for i in range(10)]
    )
    written_files = get_file_mtimes(tmp_path / "table").items() - mtimes_before.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path, _ in written_files
            if path.suffix == ".parquet"
        )
        == 10 * 20
    )
    assert_same_rows(current_df.groupBy("amount").count(), [(1.0, 19_990), (2.0, 10)])


def test_merge_on_read_table_is_consistent_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revised, "BATCHES_PER_CYCLE", 3)
    table, expected = (
        revised.MergeOnReadTable(
            spark, str(tmp_path), "id int, value int, part int", "part", ["id"]
        ),
        {},
    )
    for batch_id, changes in enumerate(
        [{1: 1, 2: 1}, {1: None}, {3: 2}, {}, {1: 5, 2: None}, {3: 6}, {2: 7, 1: None}]
    ):
        rows = [(key, value, key % 2, value is None) for key, value in changes.items()]
        batch_df = make_df(spark, rows, "id int, value int, part int, removed boolean")
        table.apply(batch_id, lambda _, batch_df=batch_df: batch_df)
        expected |= changes
        assert_same_rows(
            table.read().drop("part"),
            [row for row in expected.items() if row[1] is not None],
        )


def test_reclusters_only_years_with_new_points(deliver, tmp_path):
    points = [
        (row_id, None, 1991, co2, 1.0)
        for row_id, co2 in enumerate((0.0, 2.0, 5.0, 20.0, 25.0))
    ]
    deliver(panels.live_clusters, [(9, "A", 1990, 1.0, 1.0), *points[2:]], PANEL)
    mtimes_before = get_file_mtimes(tmp_path / "table/year=1990")
    labelled_df = deliver(panels.live_clusters, points[:3], PANEL)
    assert_same_rows(
        labelled_df.select("row_id", "label"),
        [(0, 2), (1, 2), (2, 1), (3, 0), (4, 0), (9, 0)],
    )
    assert (
        mtimes_before and get_file_mtimes(tmp_path / "table/year=1990") == mtimes_before
    )


def test_every_line_is_ingested_or_quarantined_exactly_once(spark, tmp_path):
    # The second line of each batch is deliberately malformed.
    for first_line_id in (0, 2):
        lines = [
            (first_line_id, "f", "0,A,1990,1,2"),
            (first_line_id + 1, "f", '1,"B,1990'),
        ]
        make_df(spark, lines, LINES_SCHEMA).write.parquet(f"{tmp_path}/inbox", "append")
        main(["stream", f"{tmp_path}/inbox", str(tmp_path), "--job", "ingest-lines"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/table").select("line_id", "year"),
        [(0, 1990), (2, 1990)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(1, "f", '1,"B,1990'), (3, "f", '1,"B,1990')],
    )


def test_incoming_points_use_latest_model_as_of_their_year(spark, tmp_path):
    saved_rows = [(0, "A", 1990, 0.0, 0.0, 3), (1, "B", 1990, 2.0, 0.0, 1)]
    make_df(spark, saved_rows, RESULTS_SCHEMA).write.parquet(f"{tmp_path}/saved")
    incoming_rows = [
        (0, "C", 1989, 0.0, 0.0),
        (1, "C", 1990, 1.0, 0.0),
        (2, "C", 1995, 0.0, 2.0),
    ]
    make_df(spark, incoming_rows, PANEL).write.parquet(f"{tmp_path}/inbox")
    main(
        [
            "stream",
            f"{tmp_path}/inbox",
            str(tmp_path),
            "--job",
            "assign-clusters",
            "--saved",
            f"{tmp_path}/saved",
        ]
    )
    expected = [
        (0, 1989, None, None, None),
        (1, 1990, 1990, 1, 1.0),
        (2, 1995, 1990, 3, 4.0),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/table"), expected)


def test_running_job_processes_new_input_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = figures.latest_figures(
        read_parquet_stream(spark, f"{tmp_path}/inbox", UPDATES_SCHEMA), str(tmp_path)
    )
    (query,) = job.start(processingTime="100 milliseconds")
    try:
        for update_id, amount in enumerate((5.0, 6.0), start=1):
            make_df(
                spark, [update(update_id, 1990, amount)], UPDATES_SCHEMA
            ).write.parquet(f"{tmp_path}/inbox", "append")
            # Wait twice: the first call can return based on a file listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_same_rows(job.read().select("amount"), [(amount,)])
    finally:
        query.stop()

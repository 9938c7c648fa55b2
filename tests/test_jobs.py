"""End-to-end tests that run the batch jobs through the CLI and check their output files."""

import csv
from datetime import UTC, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from cohortree.cli import main
from cohortree.plans.clustering import cluster_by_period, resume_clustering
from cohortree.plans.reporting import summarise_result_folders
from cohortree.plans.revising import PanelStore
from cohortree.queries.clusters import cluster_sizes
from cohortree.sources.panel_csv import read_panel_csv, write_panel_csv
from cohortree.sources.result_folders import ResultFolders
from cohortree.sources.tables import (
    PANEL,
    RESULTS_SCHEMA,
    SCHEMAS,
    UPDATES_SCHEMA,
    read_table,
)
from tests.awkward_tables import NAMES
from tests.support import assert_same_rows, get_file_mtimes, make_df, records

CO2_FILE = "Country Name,2000,2001,2010\nA,,1,2\nB,,0,3\nC,4,0,\n"
GDP_FILE = "Country Name,Code,2000,2001,2010\nA,AAA,10000,20000,\nB,BBB,30000,40000,50000\nC,GRP,60000,0,70000\n"
COUNTRY_LINES = [
    "1,A,2001,1.0,2.0",
    "2,A,2010,2.0,2.0",
    "3,B,2000,2.0,3.0",
    "4,B,2010,3.0,5.0",
]
GROUP_LINES = [*COUNTRY_LINES, "5,C,2000,4.0,6.0", "6,C,2010,4.0,7.0"]
PANEL_HEADER = ",Country Name,Year,Co2,Gdp"
RESULT_HEADER = "country,year,co2,gdp,label"


def run(*args):
    main([str(arg) for arg in args])


def read_data_lines(folder, header):
    """Check each CSV file's header and return the folder's data lines in file name order."""
    files = [path.read_text().splitlines() for path in sorted(folder.glob("*.csv"))]
    assert files and all(lines[0] == header for lines in files)
    return [line for lines in files for line in lines[1:]]


@pytest.fixture
def inputs(spark, tmp_path):
    folder = tmp_path / "inputs"
    (folder / "wide").mkdir(parents=True)
    (folder / "wide/co2_1.csv").write_text(CO2_FILE)
    (folder / "wide/gdp_1.csv").write_text(GDP_FILE, newline="\r\n")
    reference_tables = {
        "country_registry": [("AAA", "A", None), ("BBB", "Republic of B", None)],
        "country_aliases": [("b", "BBB")],
        "world_shapes": [
            (1, "AAA", "A", "West", 5.0, b"\x01\xff"),
            (2, "ZZZ", "Z", "East", 9.0, b"\x02"),
        ],
    }
    for name, rows in reference_tables.items():
        make_df(spark, rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_prepare_writes_panel_report_and_preview(spark, inputs, tmp_path):
    wide_paths = (inputs / "wide/co2_1.csv", inputs / "wide/gdp_1.csv")
    out = tmp_path / "out"
    run("prepare", *wide_paths, out, "--registry", inputs / "country_registry.parquet")
    assert read_data_lines(out / "panel", PANEL_HEADER) == COUNTRY_LINES
    missing_cells = read_data_lines(
        out / "missing_cells", "table_name,column_name,n_cells,n_missing"
    )
    assert {"co2,total,12,3", "gdp,total,15,1"} <= set(missing_cells)
    assert_same_rows(
        spark.read.parquet(f"{out}/preview"),
        [(2010, 2.0, 2.0, "A"), (2010, 3.0, 5.0, "B")],
    )

    run("prepare", *wide_paths, out, "--within-country")
    assert read_data_lines(out / "panel", PANEL_HEADER) == [
        line for line in GROUP_LINES if not line.startswith("3,B")
    ]


def test_audit_accounts_for_every_line(spark, inputs, tmp_path):
    # Intentionally malformed input.
    (inputs / "wide/co2_2.csv").write_text(
        'Country Name,1999\nA,inf\n"Open,1\n\nShort\nLong,1,2\n"B, C",1e3\n'
    )
    run("audit", inputs / "wide", tmp_path / "out")
    valid_stats = [
        (name, 3, 0, 0, 0, 0, 3, None, 0) for name in ("co2_1.csv", "gdp_1.csv")
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/account"),
        [*valid_stats, ("co2_2.csv", 6, 1, 1, 1, 1, 2, 3, 1)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "line_no", "reason"
    )
    assert_same_rows(
        quarantine_df, enumerate(["bad_quote", "blank", "short", "long"], start=3)
    )


def test_prepare_keeps_lines_after_unclosed_quote(spark, inputs, tmp_path):
    # Intentionally malformed input.
    (inputs / "co2.csv").write_text(CO2_FILE.replace("\n", '\n"Open,1,2,3\n', 1))
    run("prepare", inputs / "co2.csv", inputs / "wide/gdp_1.csv", tmp_path / "out")
    assert read_data_lines(tmp_path / "out/panel", PANEL_HEADER) == GROUP_LINES
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").drop("line_id")
    assert_same_rows(quarantine_df, [("co2.csv", '"Open,1,2,3', "bad_quoting")])


def test_prepare_files_quarantines_malformed_lines(spark, inputs, tmp_path):
    # Intentionally malformed input.
    (inputs / "wide/co2_2.csv").write_text('Country Name,1999\n"Open,1\n,1\nLong,1,2\n')
    run("prepare-files", inputs / "wide", tmp_path / "out")
    assert read_data_lines(tmp_path / "out/panel", PANEL_HEADER) == GROUP_LINES
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("file_name", "reason"),
        [
            ("co2_2.csv", reason)
            for reason in ("bad_quoting", "no_country", "field_count")
        ],
    )


def test_cluster_overwrites_previous_results_and_counts_input_lines(spark, tmp_path):
    points = [
        f'{i},"{name}",1970,{co2},1'
        for i, (name, co2) in enumerate(zip([" a,", *"bcde"], (0, 2, 5, 20, 25)))
    ]
    (tmp_path / "panel.csv").write_text(
        "\n".join([PANEL_HEADER, *points, "5,f,1972,1,1", "6,g,1970,NA,1"])
    )
    out = tmp_path / "results"
    run("cluster", tmp_path / "panel.csv", out)
    assert [path.name for path in sorted(out.glob("csv_*"))] == ["csv_1970", "csv_1972"]

    run("cluster", tmp_path / "panel.csv", out, "--years", "1965-1971")
    assert [path.name for path in out.glob("csv_*")] == ["csv_1970"]
    rows = csv.reader(read_data_lines(out / "csv_1970", RESULT_HEADER))
    assert {row[0]: int(row[-1]) for row in rows} == {
        " a,": 2,
        "b": 2,
        "c": 1,
        "d": 0,
        "e": 0,
    }
    assert sorted(read_data_lines(out / "_lines", "kind,count")) == [
        "header,1",
        "other_year,1",
        "point,5",
        "unusable,1",
    ]
    assert (tmp_path / "panel.csv").exists()


def test_full_pipeline_writes_to_one_output_root(spark, inputs, tmp_path):
    run(
        "run",
        inputs / "wide/co2_1.csv",
        inputs / "wide/gdp_1.csv",
        tmp_path / "out",
        "--atlas",
        inputs,
    )
    layer_df = spark.read.parquet(f"{tmp_path}/out/map/layer").select(
        "year", "colour", "caption", "geometry"
    )
    assert_same_rows(
        layer_df,
        [
            (year, "firebrick", f"YEAR: {year} - CLUSTER: {k}", b"\x01\xff")
            for year, k in ((2001, 1), (2010, 2))
        ],
    )
    base_df = spark.read.parquet(f"{tmp_path}/out/map/base").select(
        "shape_id", "colour"
    )
    assert_same_rows(base_df, [(1, "white"), (2, "white")])
    assert len(list((tmp_path / "out/scatter").glob("year=*"))) == 3


def test_report_reads_externally_written_result_folders(spark, inputs, tmp_path):
    files = {
        "csv_1963/a.csv": "A,1963,1,1,0",
        "csv_1964/notes.txt": "no,rows,in,this,year",
        "csv_1970/a.csv": "B,1970,1,2,1\nA,1970,NaN,2,",
        "csv_1970/b.csv": "A,1970,3,4,0",
        "csv_1970/b.csv.bak": "A,1970,3,4,0",
    }
    for name, lines in files.items():
        (tmp_path / "saved" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "saved" / name).write_text(f"{RESULT_HEADER}\n{lines}\n")
    assert_same_rows(
        summarise_result_folders(spark, f"{tmp_path}/saved"),
        [(1970, 3, 2, 2, 4.0, 8.0)],
    )
    run("report", tmp_path / "saved", tmp_path / "out", "--atlas", inputs)
    scatter_df = spark.read.parquet(f"{tmp_path}/out/scatter").select(
        "draw_order", "hover", "colour"
    )
    assert_same_rows(scatter_df, [(0, "A", "firebrick"), (1, "B", "darkcyan")])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/map/layer").select("caption"),
        [("YEAR: 1970 - CLUSTER: 2",)],
    )


def test_validate_accounts_for_every_row(spark, awkward_tables, tmp_path):
    run("validate", f"{awkward_tables}/panel_points.parquet", tmp_path)
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "quarantine")
    )
    assert_same_rows(
        accepted_df.union(rejected_df.drop("reason")),
        read_table(spark, awkward_tables, "panel_points"),
    )
    assert (
        accepted_df.count() == accepted_df.select("country", "year").distinct().count()
    )
    counts = [
        int(line.split(",")[1])
        for line in read_data_lines(tmp_path / "reasons", "reason,count")
    ]
    assert len(counts) == 6 and sum(counts) == rejected_df.count()


def test_runs_builtin_query_by_name(spark, small_tables, tmp_path):
    run("query", small_tables, tmp_path / "out", "--name", "cluster_sizes")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), cluster_sizes(spark, small_tables)
    )


def test_panel_rows_are_sorted_across_files(cramped, small_tables, tmp_path):
    run(
        "prepare",
        f"{small_tables}/co2_wide.parquet",
        f"{small_tables}/gdp_wide.parquet",
        tmp_path,
    )
    row_indices = [
        int(line.split(",")[0])
        for line in read_data_lines(tmp_path / "panel", PANEL_HEADER)
    ]
    assert len(list((tmp_path / "panel").glob("*.csv"))) > 4
    assert row_indices == sorted(set(row_indices))


def test_csv_round_trip_preserves_names_and_numbers(spark, tmp_path):
    names = [name for name in NAMES if name] + [
        "carriage\rreturn",
        "both\r\nends",
        '""',
        "tab\t",
        "﻿mark",
    ]
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, inf, -inf, nan, None]
    rows = [
        (i, name, 1990, values[i % len(values)], 1 / 3) for i, name in enumerate(names)
    ]
    write_panel_csv(
        make_df(spark, rows, PANEL).withColumnRenamed("row_id", "row_index"),
        f"{tmp_path}/panel",
    )
    assert_same_rows(read_panel_csv(spark, f"{tmp_path}/panel"), rows, tolerance=0)

    results = ResultFolders(spark, f"{tmp_path}/results")
    results.overwrite(
        make_df(spark, [(*row, None) for row in rows], RESULTS_SCHEMA).drop("row_id")
    )
    assert_same_rows(results.read(), [(*row[1:], None) for row in rows], tolerance=0)


def test_resume_recomputes_only_incomplete_years(spark, small_tables, tmp_path):
    panel_df = read_table(spark, small_tables, "panel_points")
    years = range(1988, 1994)
    resume_clustering(panel_df, str(tmp_path), range(1988, 1991))
    mtimes_before = get_file_mtimes(tmp_path)
    # Simulate the partial output of a run killed while writing 1991.
    (tmp_path / "csv_1991").mkdir()
    (tmp_path / "csv_1991/part-0.csv").write_text(f"row_id,{RESULT_HEADER}\n1,Cut o")

    assert resume_clustering(panel_df, str(tmp_path), years, years_per_step=2) == [
        1991,
        1992,
        1993,
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert_same_rows(
        ResultFolders(spark, str(tmp_path)).read(),
        cluster_by_period(panel_df, years=years),
    )

    mtimes_before = get_file_mtimes(tmp_path)
    run(
        "resume",
        f"{small_tables}/panel_points.parquet",
        tmp_path,
        "--years",
        "1988-1993",
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_resume_completes_interrupted_csv_clustering(
    spark, small_tables, tmp_path, monkeypatch
):
    lines_df = (
        read_table(spark, small_tables, "panel_lines").orderBy("line_id").dropna()
    )
    (tmp_path / "panel.csv").write_text(
        "\n".join(text for (text,) in records(lines_df.select("line_text")))
    )
    baseline_dir = tmp_path / "whole"
    out = tmp_path / "out"
    original_replace_years = ResultFolders.replace_years
    run("cluster", tmp_path / "panel.csv", baseline_dir)

    def crash_after_one_step(*args, **kwargs):
        original_replace_years(*args, **kwargs)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr("cohortree.plans.clustering.task_rows", lambda _: 4)
        patch.setattr(ResultFolders, "replace_years", crash_after_one_step)
        run("cluster", tmp_path / "panel.csv", out)
    mtimes_before = get_file_mtimes(out)
    assert 0 < len(list(out.glob("csv_*"))) < len(list(baseline_dir.glob("csv_*")))

    run("resume", tmp_path / "panel.csv", out)
    assert mtimes_before.items() <= get_file_mtimes(out).items()
    for year in baseline_dir.glob("csv_*"):
        assert sorted(read_data_lines(out / year.name, RESULT_HEADER)) == sorted(
            read_data_lines(year, RESULT_HEADER)
        )
    mtimes_before = get_file_mtimes(out)
    run("resume", tmp_path / "panel.csv", out)
    assert get_file_mtimes(out) == mtimes_before


def test_resume_discards_stale_results_when_input_changes(tmp_path, spark):
    for command, content in {
        "cluster": "0,Old,1970,1,1\n1,Old,1971,1,1",
        "resume": "0,New,1970,1,1",
    }.items():
        (tmp_path / "panel.csv").write_text(content)
        run(command, tmp_path / "panel.csv", tmp_path / "out")
    assert_same_rows(
        ResultFolders(spark, f"{tmp_path}/out").read(), [("New", 1970, 1.0, 1.0, 0)]
    )


@pytest.mark.parametrize("days", [(2, 20), (20, 2)])
def test_upsert_is_independent_of_arrival_order(spark, tmp_path, days):
    feeds = {
        2: [(1990, 4.0, False), (1991, 5.0, False)],
        20: [(1990, 9.0, False), (1991, 5.0, True)],
    }
    store = PanelStore(spark, str(tmp_path))
    store.load(make_df(spark, [(0, "A", 1990, 1.0, 1.0)], PANEL))
    for day in days:
        ts = datetime(2022, 1, day, tzinfo=UTC)
        store.upsert(
            make_df(
                spark,
                [(day, "A", "co2", *update, ts, ts, None) for update in feeds[day]],
                UPDATES_SCHEMA,
            )
        )
    assert_same_rows(store.panel.read(), [("A", 1990, 9.0, 1.0, "updated")])


def test_revise_rewrites_only_affected_year_partitions(spark, tmp_path):
    panel = [
        (0, "A", 1990, 1.0, 1.0),
        (1, "A", 1991, 1.0, 1.0),
        (2, "A", 1992, 1.0, 1.0),
        (3, "A", 1993, nan, None),
    ]
    ts = datetime(2022, 1, 1, tzinfo=UTC)
    updates = [("B", "co2", 1991, 5.0, False), ("B", "gdp", 1991, 2e4, False)]
    updates += [("A", indicator, 1992, 1.0, True) for indicator in ("co2", "gdp")]
    feed_df = make_df(
        spark,
        [(i, *update, ts, ts, None) for i, update in enumerate(updates)],
        UPDATES_SCHEMA,
    )
    for name, df in {
        "panel": make_df(spark, panel, PANEL),
        "none": feed_df.filter(F.lit(False)),
        "feed": feed_df,
    }.items():
        df.write.parquet(f"{tmp_path}/{name}")
    root = tmp_path / "store"
    run("revise", tmp_path / "none", root, "--load", tmp_path / "panel", "--run-no", 1)
    mtimes_before = get_file_mtimes(root / "panel/year=1990") | get_file_mtimes(
        root / "results/year=1990"
    )

    store = PanelStore(spark, str(root))
    for _ in range(2):
        run("revise", tmp_path / "feed", root, "--run-no", 2)
        values = [("A", 1990, 1.0, 1.0), ("A", 1991, 1.0, 1.0), ("B", 1991, 5.0, 2.0)]
        assert_same_rows(
            store.panel.read(),
            [(*v, status) for v, status in zip(values, ("kept", "kept", "inserted"))],
        )
        assert_same_rows(
            store.results.read(),
            [
                (*v, *label_and_run)
                for v, label_and_run in zip(values, ((0, 1), (0, 2), (1, 2)))
            ],
        )
    assert mtimes_before and mtimes_before.items() <= get_file_mtimes(root).items()

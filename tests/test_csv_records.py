"""Tests for reading CSV files in input splits, including multiline fields and malformed lines."""

import csv
import random
from math import inf

import pytest
from pyspark.sql import functions as F

from cohortree.session import settings
from cohortree.sources.csv_records import read_records
from cohortree.sources.result_folders import ResultFolders
from cohortree.sources.text_files import read_lines
from cohortree.sources.wide_csv import parse_wide_lines, read_wide_csv
from tests.support import assert_same_rows, records

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "4096"}


@pytest.mark.parametrize("letters", ['ab,"', 'ab,"\n\n\r'])
def test_large_file_is_read_in_multiple_partitions(spark, tmp_path, letters):
    rng = random.Random(0)
    names = [
        "".join(rng.choices(letters, k=9000 if i == 700 else rng.randint(1, 6)))
        for i in range(1500)
    ]
    rows = [(name, 1990, float(i), 0.5, i % 3) for i, name in enumerate(names)]
    (tmp_path / "csv_1990").mkdir()
    with (tmp_path / "csv_1990/year.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("country", "year", "co2", "gdp", "label"), *rows])
    with settings(spark, SMALL_SPLITS):
        results = ResultFolders(spark, str(tmp_path))
        actual_rows = records(results.read().withColumn("task", F.spark_partition_id()))
        assert_same_rows([row[:-1] for row in actual_rows], rows)
        assert len({row[-1] for row in actual_rows}) > 4
        assert [row[1:] for row in sorted(records(results.read_identified()))] == rows


def test_unclosed_quote_rejects_only_its_own_line(spark, tmp_path):
    # Intentionally malformed input.
    malformed = {
        10: '"Open,1,2',
        20: 'Inch",1,2',
        200: '"Lone,1',
        300: "Short,1",
        400: "Long,1,2,3",
        900: '"Again,1,2',
    }
    names = [{500: "two\nlines", 700: "a, b"}.get(i, f"Land {i}") for i in range(1000)]
    lines = [
        f'"{name}",{i},2' if i in (500, 700) else f"{name},{i},2"
        for i, name in enumerate(names)
    ]
    for i, line in reversed(malformed.items()):
        lines.insert(i, line)
    (tmp_path / "co2.csv").write_text(
        "\n".join(["Country Name,1990,1991", *lines, "", ""])
    )
    with settings(spark, SMALL_SPLITS):
        wide = read_wide_csv(spark, f"{tmp_path}/co2.csv")
    assert [row[1:] for row in sorted(records(wide.table))] == [
        (name, i, 2) for i, name in enumerate(names)
    ]
    expected_rejects = [
        (line, "bad_quoting" if '"' in line else "field_count")
        for line in malformed.values()
    ]
    assert_same_rows(wide.rejected.select("line_text", "reason"), expected_rejects)


def test_wide_readers_parse_numbers_consistently(spark, tmp_path):
    cells = {
        "inf": None,
        "1d": None,
        "NaN": None,
        "Infinity": None,
        "1e999": None,
        " 2e1 ": 20.0,
        '"3"': 3.0,
    }
    years = range(1990, 1990 + len(cells))
    (tmp_path / "co2_1.csv").write_text(
        f"Country Name,{','.join(map(str, years))}\nA,{','.join(cells)}\n"
    )
    assert records(read_wide_csv(spark, str(tmp_path)).table)[0][2:] == tuple(
        cells.values()
    )
    long_df = parse_wide_lines(read_lines(spark, str(tmp_path), numbered=True)).cells
    assert_same_rows(long_df.select("year", "amount"), zip(years, cells.values()))
    assert (
        read_wide_csv(spark, str(tmp_path), infinite=True).table.first()["y1993"] == inf
    )


def test_mismatched_headers_raise_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Country Name,1990\nA,1\n")
    (tmp_path / "b.csv").write_text("Country Name,1991\nB,1\n")
    with pytest.raises(ValueError, match="different headers"):
        read_records(spark, str(tmp_path))

"""Build a copy of the small tables with edge-case rows added. All names and malformed lines are synthetic."""

from __future__ import annotations

import itertools
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortree.sources.tables import get_table_location
from tests.support import TABLES

NAMES = [
    None,
    "",
    " ",
    "  Padded  ",
    '"',
    'Say "when", please',
    "back\\slash\\",
    "two\nlines",
    "#hash",
    "null",
    "Country Name",
    "ＯWide",
    "𠮷Beyond",
    "ÉLAN",
    "Twin",
    "Twim",
    "Shared",
]
VALUES = [None, nan, inf, -inf, 0.0, -0.0, -2.5, 1.0, 1.0, 2.0, 0.1 + 0.2, 1e-7, 4321.0]

PANEL_LINES = [
    None,
    "",
    ",,,,",
    '1,"",1990,1,2',
    '2,"Open,1990,1,2',
    '3,Mid"quote,1990,1,2',
    '4,"After"wards,1990,1,2',
    '5,Extra,1990,1,2,"broken',
    '6,"Say ""when"", please",+1990, 1.5e0 ,.5,more',
    "9223372036854775807,Big,1990,5.,-0.0",
    "9223372036854775808,Bigger,2147483648,1e999,1",
    "7, Padded ,01990,1d,0x10",
    "8,Tabbed,1990,\t1,2",
    "9,Point,1990.0,1,2",
    "10,Twin,1990,1,2",
    "10,Twin,1990,1,2",
    '11,"two\nlines",1990,7,2',
    '12,"' + 'long, ""long"" ' * 5000 + '",1990,3,4',
]

WIDE_FILES = {
    "co2_odd.csv": [
        'Country Name,1990,note,1990,"1991", 1992,12345',
        "Twin,1,x,2,,4,5",
        '"Say ""when"", please",0,x,2,1e1,4,5',
        '"",1,x,2,3,4,5',
        "Short,1",
        'Bad",1,x,2,3,4,5',
        None,
    ],
    "gdp_odd_one.csv": [
        "Country Name,1991,Code,1990,Code",
        "Twin,10,,NA,B",
        "Twin,30,TWN,40,B",
    ],
    "gdp_no_header.csv": [None, "Twin,1"],
    "gdp_bad_header.csv": ['"Country Name,1990', "Twin,1"],
    "co2_only_header.csv": ["Country Name,1990"],
    "co2_no_years.csv": ["Country Name", "Twin"],
    "other.csv": ["Country Name,1990", "Twin,1"],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy each standard table from `source_dir` to `target_dir`, adding edge-case rows and randomizing row order."""
    rng = random.Random(7)
    edge_case_rows = _generate_edge_case_rows(rng)
    for name in TABLES:
        table = pq.read_table(get_table_location(source_dir, name))
        rows = table.to_pylist() + [
            dict(zip(table.column_names, row)) for row in edge_case_rows[name]
        ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            get_table_location(str(target_dir), name),
        )


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[tuple]]:
    # Generate ids far below and far above the existing range.
    ids = (sign * (2**40 + offset) for offset in itertools.count() for sign in (-1, 1))

    def generate_values(count: int) -> list[float | None]:
        return [
            rng.choice(VALUES) if rng.random() < 0.4 else rng.random()
            for _ in range(count)
        ]

    def generate_panel_rows() -> list[tuple]:
        mixed = [
            (name, year, *generate_values(2))
            for name in NAMES * 2
            for year in (None, 1985, 1990, 1991)
        ]
        all_equal = [(name, 2030, 0.1, 0.7) for name in NAMES]
        singletons = [("Twin", year, 1.5, 2.5) for year in (-5, 2040)]
        constant_series = [("Steady", year, 0.1, 0.3) for year in range(1970, 2020, 3)]
        return [
            (next(ids), *row)
            for row in mixed + all_equal + singletons + constant_series
        ]

    def generate_update() -> tuple:
        published_at = datetime(2022, 12, 1, tzinfo=UTC) + timedelta(
            microseconds=rng.choice([-(10**12), -1, 0, 1])
        )
        received_at = published_at + timedelta(
            days=1, microseconds=rng.choice([-1, 0, 1])
        )
        series_key = rng.choice(NAMES[:6]), rng.choice(
            ["co2", "gdp", "co2", "gdp", "CO2", "unknown", None]
        )
        year = rng.choice([None, -5, 1990, 1991])
        withdrawn = rng.random() < 0.2
        return (
            next(ids),
            *series_key,
            year,
            rng.choice(VALUES),
            withdrawn,
            published_at,
            received_at,
            rng.choice(NAMES),
        )

    updates = [generate_update() for _ in range(300)]
    codes = [None, "", "twn", " TWN", "TWN", "shared", "ÉLN"]
    return {
        "co2_wide": [
            (next(ids), name, *generate_values(60)) for name in NAMES + NAMES[-4:]
        ]
        + [(next(ids), "\t", *[None] * 60)],
        "gdp_wide": [
            (next(ids), name, rng.choice(codes), *generate_values(61))
            for name in NAMES + NAMES[-6:] + ["\t"]
        ],
        "wide_lines": [
            (2**40 + 100 * file_index + line_index, name, line)
            for file_index, (name, lines) in enumerate(WIDE_FILES.items())
            for line_index, line in enumerate(lines)
        ],
        "panel_lines": [(next(ids), "odd.csv", line) for line in PANEL_LINES],
        "panel_points": generate_panel_rows(),
        "saved_results": [
            (*row, rng.choice([None, -1, 0, 1, 13])) for row in generate_panel_rows()
        ],
        "indicator_updates": updates + updates[:80],
        "country_registry": [
            ("TWN", "Twin", "Shared"),
            ("AAA", "élan", "Shared"),
            ("éln", "𠮷Beyonds", "Twin"),
            ("X", "x", None),
        ],
        "country_aliases": [
            ("twin", "AAA"),
            ("#hash", "NONE"),
            ("null", "TWN"),
            ("NULL", "AAA"),
            ("null", "TWN"),
        ],
        "world_shapes": [
            (next(ids), code, name, continent, population, b"\x00\xff")
            for code, name, continent, population in [
                ("TWN", None, None, 5.0),
                ("TWN", "antarctica", "unknown", 7.0),
                ("AAA", "Antarctica", "South", 1.0),
                ("AAA", "Empty", "South", nan),
                ("NONE", "Hash", "South", 2.0),
                (None, "Nowhere", "South", 3.0),
            ]
        ],
    }

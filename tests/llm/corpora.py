"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "size score rank kept item length label bucket key copies weight target row content host verdict spans n_removed "
    "component_id payload shard _row _rows _key _slice"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two\u00a0words here",
    "naïve 𠮷野家 \x00 end",
    "x" * 30_000,
    "ha " * 400,
]


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random synthetic words separated by mixed whitespace."""
    separators = [" "] * 12 + ["\n", "  ", "\t", " \r\n"]
    return "".join(
        f"w{rng.randrange(vocabulary)}{rng.choice(separators)}"
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = split(text)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding columns to test name collisions."""
    full_rows = [
        (doc_id, text, None, (*source, None)[0], text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return with_colliding_columns(make_df(spark, full_rows, DOCUMENTS_SCHEMA))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns that operators must not confuse with their internal columns."""
    extra_columns = {name: F.lit("extra") for name in COLLIDING_COLUMNS} | {
        "odd.name": F.create_map(F.lit("a"), F.lit(1))
    }
    return df.withColumns(extra_columns)


def with_edge_case_ids(
    texts: dict[int, str | None],
) -> list[tuple[int | None, str | None]]:
    """Return the rows plus three that should be ignored: a null id, an exact duplicate, and a reused id with null text."""
    first_row = next(iter(texts.items()))
    return [*texts.items(), (None, first_row[1]), first_row, (first_row[0], None)]


def find_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest node id in its connected component."""
    components = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components

"""Test that operators return the same rows when shuffle output is partially lost and recomputed."""

import pyarrow.parquet as pq
import pytest

from cohortree.llm import queries
from tests.faults import assert_survives_shuffle_loss

FILE_COUNT = 4


@pytest.fixture(scope="module")
def split_tables(tmp_path_factory, small_tables):
    """Split each small table into several files so that even the first shuffle is only partially lost."""
    folder = tmp_path_factory.mktemp("split")
    for name in ("documents", "labels", "pages", "embeddings"):
        table = pq.read_table(f"{small_tables}/{name}.parquet")
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(FILE_COUNT):
            pq.write_table(
                table.take(list(range(part, len(table), FILE_COUNT))),
                table_dir / f"part-{part}.parquet",
            )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.similar_documents,
        queries.nearest_vectors,
        queries.document_quality,
        queries.repeated_passages,
        queries.archived_pages,
        queries.duplicate_vectors,
        queries.source_mix,
    ],
    ids=lambda query: query.__name__,
)
def test_operators_recover_from_shuffle_loss(spark, split_tables, query):
    assert_survives_shuffle_loss(spark, lambda: query(spark, split_tables))

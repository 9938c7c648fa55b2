"""Test the corpus queries against their reference SQL on standard and edge-case tables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortree.llm import queries, queries_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, generate_text
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.similar_documents: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.repeated_passages: queries_sql.KEPT_WORD_DIGESTS,
    queries.archived_pages: queries_sql.ARCHIVE_RECORDS,
}


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("odd")
    base = generate_text(rng, 300)
    texts = [
        base,
        f"\n {apply_random_edits(rng, base, 3)}\t",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    # These URLs are synthetic test data.
    urls = rng.choices(
        [
            None,
            "",
            "http://Ads.Example.NET",
            "ftp://example.com/en/?a",
            "a://b.net/fr/",
        ],
        k=len(texts),
    )
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        folder / "documents.parquet",
    )
    pq.write_table(
        pa.table({"page_id": range(len(texts)), "url": urls, "html": texts}),
        folder / "pages.parquet",
    )
    return str(folder)


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, query, folder, request):
    folder = request.getfixturevalue(folder)
    expected = run_sql(folder, SQL_BY_QUERY[query], ["documents", "pages"])
    actual = query(spark, folder).toArrow()
    assert (
        actual.column_names == expected.column_names
        and actual.schema.types == expected.schema.types
    )
    assert_same_rows(actual, expected)

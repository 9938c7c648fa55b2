"""Test the prefix-tree similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortree.llm import jaccard, parcels, queries
from cohortree.llm.jaccard import find_near_duplicate_groups
from cohortree.llm.prefix_tree import PrefixTree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_components,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split,
    with_edge_case_ids,
)
from tests.support import assert_same_rows, records


def brute_force_jaccard_groups(texts, size=5, percent=75):
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split(text)]
        shingles[doc_id] = {
            tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
        } - {()}
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= percent * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return [
        (doc_id, len(shingles[doc_id]), group_id)
        for doc_id, group_id in find_components(shingles, edges).items()
    ]


def numbered(rng, texts):
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 6), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=12,
    ),
    st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_pruning_preserves_connected_components(members, threshold):
    weights = np.array([1, 3, 1, 2, 5, 1, 4])
    token_sets = [tokens for tokens, _ in members]
    sizes = np.array(
        [
            weights[list(tokens)].sum() + unshared_count
            for tokens, unshared_count in members
        ]
    )
    overlaps = {
        (a, b): int(weights[list(token_sets[a] & token_sets[b])].sum())
        for a, b in combinations(range(len(token_sets)), 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= threshold * int(sizes[a] + sizes[b] - n)
    ]
    tree = PrefixTree(
        [np.array(sorted(tokens)) for tokens in token_sets], weights, sizes
    )
    assert tree.connect(np.arange(len(token_sets)), threshold).tolist() == list(
        find_components(range(len(token_sets)), edges).values()
    )


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 20_000)
    pairs = [
        "a b c d e f g h",
        "A b\tc d e f G",
        "i j k l m n o",
        "i j k l m n",
        "ONE",
        "ÉTÉ",
        "été",
        "ha " * 9,
    ]
    texts = numbered(
        rng,
        [
            long_text,
            apply_random_edits(rng, long_text, 50),
            *pairs,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    )
    assert_same_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, with_edge_case_ids(texts))
        ),
        brute_force_jaccard_groups(texts),
    )


def test_multi_stage_shuffle_preserves_groups(spark, monkeypatch):
    monkeypatch.setattr(parcels, "_FAN_OUT", 2)
    rng = random.Random(4)
    originals = [generate_text(rng, 150) for _ in range(12)]
    texts = numbered(
        rng,
        [
            *(
                apply_random_edits(rng, text, edits)
                for text in originals
                for edits in (0, 2, 6)
            ),
            *EDGE_CASE_TEXTS,
        ],
    )
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, texts.items())),
        brute_force_jaccard_groups(texts),
    )


def test_handles_large_clusters_with_small_blocks(cramped):
    rng = random.Random(1)
    base = generate_text(rng, 120)
    template = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    near_duplicates = [
        apply_random_edits(rng, base, rng.randint(0, 9)) for _ in range(90)
    ]
    templated = [template + generate_text(rng, rng.randint(8, 30)) for _ in range(50)]
    texts = numbered(
        rng, [*chain, *near_duplicates, *templated, *[base] * 40, *[templated[0]] * 20]
    )
    assert_same_rows(
        find_near_duplicate_groups(
            create_documents_df(cramped, texts.items()), block_sets=6
        ),
        brute_force_jaccard_groups(texts),
    )


def test_avoids_all_pairs_join_for_near_duplicates_and_templated_pages(
    spark, monkeypatch
):
    rng = random.Random(3)
    tile_row_counts = []
    join_tiles = jaccard._join_tiles
    original = split(generate_text(rng, 200))
    template = generate_text(rng, 160)
    copies = [
        " ".join(
            f"own{copy}" if i % 50 == copy % 50 else word
            for i, word in enumerate(original)
        )
        for copy in range(200)
    ]
    pages = [template + generate_text(rng, rng.randint(22, 48)) for _ in range(200)]
    texts = numbered(rng, [" ".join(original), *copies, *pages])

    def spy_join_tiles(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return join_tiles(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_join_tiles", spy_join_tiles)
    assert_same_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, texts.items()), block_sets=8
        ),
        brute_force_jaccard_groups(texts),
    )
    assert sum(tile_row_counts) < 3 * len(texts)


def test_supports_custom_shingle_size_and_threshold(spark):
    rng = random.Random(2)
    texts = numbered(
        rng, [generate_text(rng, rng.randint(1, 9), vocabulary=5) for _ in range(150)]
    )
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts.items()),
        shingle_words=2,
        threshold=0.6,
        block_sets=10,
    )
    assert_same_rows(groups_df, brute_force_jaccard_groups(texts, size=2, percent=60))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_similar_documents_query_matches_brute_force(spark, sample_tables):
    texts = dict(
        records(
            pq.read_table(
                f"{sample_tables}/documents.parquet", columns=["doc_id", "text"]
            )
        )
    )
    assert_same_rows(
        queries.similar_documents(spark, sample_tables),
        brute_force_jaccard_groups(texts),
    )

"""Test token pieces against direct tokenizer output, and packing against sequential best-fit decreasing."""

import bisect
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortree.llm import queries
from cohortree.llm.packing import pack_best_fit, pack_documents
from cohortree.llm.tokens import WordEncoder, create_encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import make_df, records

FRAGMENTS = [
    *" \n\t\u00a0\u2003\x85\x1c.,'é𠮷7Ab",
    "  ",
    " the",
    "'s",
    "\r\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.default_tokenizer())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return create_encoder(tokenizer)


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, stop in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(stop - capacity, 0)
            yield doc_id, piece, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def count_best_fit_sequences(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(placements, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_tokenizer(tokenizer, encoder, texts):
    assert isinstance(encoder, WordEncoder)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids, _ = create_encoder(tokenizer).encode(pa.array(["Some  Words, twice words"]))
    assert (
        ids.tolist()
        == tokenizer.encode("Some  Words, twice words", add_special_tokens=False).ids
    )


def test_packs_all_edge_case_rows(spark, tokenizer):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(30)),
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "other"), (None, "no id")]
    packed_df = pack_documents(
        create_documents_df(spark, rows), queries.default_tokenizer(), capacity=64
    )
    actual = records(
        packed_df.select(
            "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
        )
    )
    assert Counter(row[:5] for row in actual) == Counter(
        expected_pieces(tokenizer, rows, 64)
    )
    count_valid_sequences([(*row[5:], row[3]) for row in actual], 64)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        create_documents_df(spark, []), queries.default_tokenizer()
    ).isEmpty()


@pytest.mark.parametrize("low, high", [(1, 100), (1, 1), (20, 45)])
def test_distributed_packing_is_within_tolerance_of_sequential_best_fit(
    cramped, low, high
):
    rng = random.Random(1)
    lengths = [rng.randint(low, high) for _ in range(400)]
    placements_df, allocated_count = pack_best_fit(
        make_df(cramped, enumerate(lengths), "item long, length long"), 100
    )
    actual = records(placements_df)
    assert sorted(item for item, _, _ in actual) == list(range(400))
    used_count = count_valid_sequences(
        [(sequence_id, offset, lengths[item]) for item, sequence_id, offset in actual],
        100,
    )
    assert (
        used_count <= allocated_count <= 1.02 * count_best_fit_sequences(lengths, 100)
    )


def test_packed_pieces_query_matches_tokenizer_and_packs_efficiently(
    spark, sample_tables, tokenizer
):
    rows = records(
        pq.read_table(f"{sample_tables}/documents.parquet", columns=["doc_id", "text"])
    )
    actual = records(queries.packed_pieces(spark, sample_tables))
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(tokenizer, rows, 2048)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    used_count = count_valid_sequences([(*row[5:], row[3]) for row in actual], 2048)
    assert used_count <= 1.005 * count_best_fit_sequences(
        [row[3] for row in actual], 2048
    )

"""Tokenize documents and split their token ids into pieces."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from cohortree.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    to_byte_buffer,
    flatten,
    lengths_to_run_ids,
    chunk_slices,
    concat_ranges,
    chunk_text_batches,
)
from cohortree.llm.frames import select_texts
from cohortree.llm.words import hash_ranges

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BYTES_PER_CALL = 2048
_MAX_CACHE_BYTES = 16 << 20
_SPECIAL_TOKEN_PATTERN = r"<[A-Za-z0-9_|/]+>"


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append `eos_id` and split into pieces of `max_length`; only the first may be shorter.

    `start` is the piece's token offset in the document, and `ids` holds little-endian unsigned 32-bit
    integers. Null text is treated as empty. The tokenizer file is read on the driver and shipped in the task closure.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable parallelism: a task has one core, and each tokenizer thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in chunk_text_batches(batches):
            encoder = encoder or create_encoder(Tokenizer.from_str(tokenizer_json))
            ids, bounds = encoder.encode(batch["text"])
            token_counts = np.diff(bounds) + 1
            piece_counts = -(-token_counts // max_length)
            rows = lengths_to_run_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            stop = (
                token_counts[rows] - (piece_counts[rows] - 1 - piece_idx) * max_length
            )
            length = np.minimum(stop, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_idx.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": binary_array(
                        np.insert(ids, bounds[1:], eos_id), lengths_to_bounds(length)
                    ),
                }
            )

    return select_texts(documents).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


class Encoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([text or ""], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        ids, counts = flatten(pa.array(id_lists, pa.list_(pa.uint32())))
        return ids.to_numpy(), lengths_to_bounds(counts)


class WordEncoder(Encoder):
    """Byte-level BPE encoder that caches each distinct word, producing the same ids several times faster."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        data, text_bounds = to_byte_buffer(texts)
        splits = _find_safe_split_points(data, text_bounds)
        dict_encoded = binary_array(data, splits).dictionary_encode()
        cache_idx = self._numbers(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        starts = self._bounds[cache_idx]
        counts = self._bounds[cache_idx + 1] - starts
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_bounds(counts)[np.searchsorted(splits, text_bounds)],
        )

    def _forget(self) -> None:
        """Reset the cache to the empty word, with the maximum hash as a sentinel to keep lookups in bounds."""
        self._words, self._ids, self._bounds = (
            pa.array([b""]),
            np.empty(0, "<u4"),
            np.zeros(2, np.int64),
        )
        self._hashes, self._by_hash = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the given distinct words, encoding and caching any misses."""
        data, bounds = to_byte_buffer(words)
        hashes = hash_ranges(np.pad(data, (0, 8)), bounds[:-1], np.diff(bounds))
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        cache_idx = np.empty_like(order)
        cache_idx[order] = self._by_hash[positions]
        is_miss = pc.not_equal(self._words.take(cache_idx), words).to_numpy(
            zero_copy_only=False
        )[order]
        misses = order[is_miss]
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[misses])
        self._by_hash = np.insert(self._by_hash, positions[is_miss], cache_idx[misses])
        self._learn(words.take(misses))
        return cache_idx

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words in batches, concatenating them only at safe split points."""
        data, bounds = to_byte_buffer(words)
        unsafe_bounds = np.setdiff1d(
            bounds, _find_safe_split_points(data, bounds[:0]), assume_unique=True
        )
        splits = np.union1d(
            unsafe_bounds,
            bounds[[s.start for s in chunk_slices(np.diff(bounds), _BYTES_PER_CALL)]],
        )
        ids, _ = super().encode(binary_array(data, splits).cast(pa.string()))
        ends = np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds[1:])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids, self._words = np.concatenate([self._ids, ids]), pa.concat_arrays(
            [self._words, words]
        )


def create_encoder(tokenizer: Tokenizer) -> Encoder:
    """Return the fastest encoder that exactly reproduces the tokenizer's output."""
    splitter = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    byte_level = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    split_safe = all(
        re.fullmatch(_SPECIAL_TOKEN_PATTERN, token.content)
        and not (token.lstrip or token.rstrip)
        for token in added_tokens
    )
    return (
        WordEncoder
        if byte_level and split_safe and tokenizer.normalizer is None
        else Encoder
    )(tokenizer)


def _find_safe_split_points(
    data: np.ndarray, required_splits: np.ndarray
) -> np.ndarray:
    """Return `required_splits` plus the offsets where byte-level BPE starts a token regardless of context.

    In ASCII, these are before a space or newline that follows a visible character, before a space that
    precedes a letter, and before a period or comma that follows a letter.
    """
    is_visible = (data >= ord("!")) & (data <= ord("~"))
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = data == ord(" ")
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
        | is_letter[:-1] & is_punctuation[1:]
    )
    is_split[:-2] |= is_space[:-1] & is_letter[1:]
    is_split[required_splits] = True
    return np.flatnonzero(is_split)

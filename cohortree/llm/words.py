"""Vectorised tokenisation and word hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortree.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    to_byte_buffer,
    lengths_to_run_ids,
    concat_ranges,
    mix64,
)

# Byte translation tables for tokenisation. Any byte mapped to a space is a word delimiter.
VERBATIM = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))
"""Split on ASCII whitespace."""
LOWER_CASE = VERBATIM.lower()
"""Split on ASCII whitespace and lowercase A-Z."""
UNPUNCTUATED = LOWER_CASE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)
"""Split on ASCII whitespace and punctuation, and lowercase A-Z."""

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. A null text has no words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte offset `origins[t]` and has `counts[t]`
    words, starting at word index `bounds[t]`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = VERBATIM):
        buffer, offsets = to_byte_buffer(
            pc.binary_join_element_wise(
                b"", texts.cast(pa.binary()).fill_null(b""), b" "
            )
        )
        # The padding terminates the last word and allows an eight-byte read at any position.
        self.data = np.frombuffer(
            buffer.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = self.data != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.origins = offsets[:-1] + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def gram_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of every `size`-word n-gram within a text, and the n-gram count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts


def read_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each range as a uint64. `data` must end in eight bytes of padding."""
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range. `data` must end in eight bytes of padding."""
    hashes = mix64(
        read_ranges(data, starts, lengths) + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_ranges = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_ranges] - 1) // 8
    range_ids = long_ranges[lengths_to_run_ids(extra_chunks)]
    offsets = concat_ranges(1, extra_chunks) * 8
    chunk_hashes = mix64(
        read_ranges(data, starts[range_ids] + offsets, lengths[range_ids] - offsets)
        ^ mix64(offsets)
    )
    hashes[long_ranges] += np.add.reduceat(
        chunk_hashes, lengths_to_bounds(extra_chunks)[:-1]
    )
    return hashes


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` hashes by repeatedly doubling the span."""
    span = 1
    while span < size:
        step = min(span, size - span)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        span += step
    return hashes


def sliding_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `size` values."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values

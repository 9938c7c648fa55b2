"""Similarity self-join of a bounded number of weighted sets using a prefix tree."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np

from cohortree.llm.arrays import (
    lengths_to_bounds,
    lengths_to_run_ids,
    concat_ranges,
    run_bounds,
)


class PrefixTree:
    """A path-compressed trie of sets whose tokens are ranks in a shared ordering.

    Sets are sorted lexicographically, so each node is a contiguous range of sets. `weights` has one entry
    per rank. A set's size may exceed its total token weight because it also counts elements unique to it.
    """

    def __init__(self, sets: list[np.ndarray], weights: np.ndarray, sizes: np.ndarray):
        self._order = np.array(
            sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        )
        self._weights, self._sizes = weights, sizes[self._order]
        self._lengths = np.array([len(sets[i]) for i in self._order])
        self._tokens, self._bounds = np.concatenate(
            [sets[i] for i in self._order]
        ), lengths_to_bounds(self._lengths)
        set_ids = lengths_to_run_ids(self._lengths)
        self._entries = set_ids * len(weights) + self._tokens
        self._weight_before = lengths_to_bounds(weights[self._tokens])
        self._holders, self._holder_counts = set_ids[
            np.argsort(self._tokens)
        ], np.bincount(self._tokens)
        self._holder_starts = lengths_to_bounds(self._holder_counts)

    def connect(self, labels: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Merge the labels of sets whose Jaccard similarity is at least `threshold`, keeping the smallest label.

        All sets probe the tree in a single traversal. A probe's overlap with the current path applies to
        every set in the subtree. A probe is pruned when matching all remaining tokens would still fall
        short of the threshold, or when every set in the subtree already has its label.
        """
        labels = labels[self._order]
        set_ids = np.arange(len(self._order))

        def meets_threshold(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (sizes - overlap) * threshold.numerator
            )

        stack = [(0, len(set_ids), 0, set_ids, np.zeros(len(set_ids), np.int64))]
        while stack:
            low, high, depth, probes, overlap = stack.pop()
            subtree_ids = set_ids[low:high]
            is_active = probes >= low
            if (labels[subtree_ids] == labels[low]).all():
                is_active &= labels[probes] != labels[low]
            if not is_active.any():
                continue
            edge_tokens = self._common_tokens(low, high - 1, depth)
            depth += len(edge_tokens)
            probes, overlap = (
                probes[is_active],
                overlap[is_active] + self._overlaps(edge_tokens)[probes[is_active]],
            )

            last_token = edge_tokens[-1] if len(edge_tokens) else -1
            remaining_weight = np.minimum(
                self._weight_after(probes, last_token),
                self._weight_after(subtree_ids, last_token).max(),
            )
            can_match = meets_threshold(
                overlap + remaining_weight,
                self._sizes[probes] + self._sizes[subtree_ids].min(),
            )
            probes, overlap = probes[can_match], overlap[can_match]

            terminal_ids = subtree_ids[self._lengths[subtree_ids] == depth]
            for set_id in terminal_ids:
                matched_labels = labels[
                    probes[
                        meets_threshold(
                            overlap, self._sizes[probes] + self._sizes[set_id]
                        )
                    ]
                ]
                if (matched_labels != labels[set_id]).any():
                    labels_to_merge = np.append(matched_labels, labels[set_id])
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
            child_bounds = (
                low
                + len(terminal_ids)
                + run_bounds(
                    self._tokens[self._bounds[subtree_ids[len(terminal_ids) :]] + depth]
                )
            )
            stack += [
                (start, stop, depth, probes, overlap)
                for start, stop in pairwise(child_bounds)
            ][::-1]
        return labels[np.argsort(self._order)]

    def _common_tokens(self, first: int, last: int, depth: int) -> np.ndarray:
        """Return the common prefix of two sets from `depth` onward, which all sets between them also share."""
        length = min(self._lengths[first], self._lengths[last])
        first_tokens, last_tokens = (
            self._tokens[self._bounds[i] + depth : self._bounds[i] + length]
            for i in (first, last)
        )
        return first_tokens[: np.append(first_tokens != last_tokens, True).argmax()]

    def _overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Return each set's weighted overlap with `tokens`."""
        counts = self._holder_counts[tokens]
        set_ids = self._holders[concat_ranges(self._holder_starts[tokens], counts)]
        return np.bincount(
            set_ids, np.repeat(self._weights[tokens], counts), len(self._order)
        ).astype(np.int64)

    def _weight_after(self, set_ids: np.ndarray, token: int) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self._entries, set_ids * len(self._weights) + token, side="right"
        )
        return (
            self._weight_before[self._bounds[set_ids + 1]]
            - self._weight_before[suffix_starts]
        )

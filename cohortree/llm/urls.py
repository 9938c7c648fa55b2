"""URL filtering with a bit-parallel wildcard automaton.

Each character of each rule is one bit in a state vector of 64-bit words. Each URL byte shifts and
masks the vector, advancing all rules at once (Shift-And). A `*` is a self-loop: its bit may stay set.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortree.llm.arrays import to_byte_buffer

ALLOW, BLOCK = "allow", "block"

_STATE_WORDS = 1 << 16
"""Number of 64-bit state words processed per chunk; they should fit in the CPU cache."""


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`.

    In either component, `*` matches any sequence of characters within that component.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or "/" in self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"{self} needs the verdict allow or block, a host without / and a path from /"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    fallback: Sequence[Rule] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Return each row's `page_id`, the `host` and `path` of its `url`, and a `verdict`.

    The longest matching rule in `rules` applies and is reported in `rule`; block rules win ties.
    If none matches, `fallback` is tried the same way and reported in `fallback_rule`, then `default` applies.
    A null URL, or one without `://`, has an empty host and path. URLs are never truncated.
    Rows are classified independently, so duplicates and null ids are preserved. Other columns are ignored.
    """
    tiers = [
        sorted(tier, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK))
        for tier in (rules, fallback)
    ]
    ranked_rules = [rule for tier in tiers for rule in tier]
    automaton = RuleAutomaton(ranked_rules)

    @F.arrow_udf("rule string, fallback_rule string, verdict string")
    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        names = [rule.name for rule in ranked_rules]
        outcomes = {
            "rule": names[: len(rules)] + [None] * (len(fallback) + 1),
            "fallback_rule": [None] * len(rules) + names[len(rules) :] + [None],
            "verdict": [rule.verdict for rule in ranked_rules] + [default],
        }
        table = pa.StructArray.from_arrays(
            [pa.array(column, pa.string()) for column in outcomes.values()], outcomes
        )
        return table.take(automaton.first_match(canonical_urls))

    url_parts = pages.select("page_id", *split_url(F.col("url")))
    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and match every URL twice.
    classified = url_parts.withColumn(
        "outcome",
        match_rules.asNondeterministic()(F.concat("host", F.lit("?"), "path")),
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "outcome.rule",
        "outcome.verdict",
        "outcome.fallback_rule",
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased `host` and the `path`, excluding the query and fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


class RuleAutomaton:
    """Matches rules against URLs in the canonical form `host?path`; neither component can contain `?`."""

    def __init__(self, rules: Sequence[Rule]):
        (
            advance_masks,
            start_mask,
            accept_mask,
            host_wildcards,
            path_wildcards,
            rule_by_bit,
        ) = ([0] * 256, 0, 0, 0, 0, [])
        for rule_index, rule in enumerate(rules):
            for glob in _globs(rule):
                bit = 1 << len(rule_by_bit)
                start_mask |= bit
                for position, byte in enumerate(glob):
                    if byte != ord("*"):
                        bit <<= 1
                        advance_masks[byte] |= bit
                    elif position < glob.index(b"?"):
                        host_wildcards |= bit
                    else:
                        path_wildcards |= bit
                accept_mask |= bit
                rule_by_bit += [rule_index] * (bit.bit_length() - len(rule_by_bit))

        def pack_mask(mask: int) -> np.ndarray:
            return np.frombuffer(
                mask.to_bytes(8 * (len(rule_by_bit) // 64 + 1), "little"), "<u8"
            )

        self._advance = np.stack([pack_mask(mask) for mask in advance_masks])
        self._stay = np.stack(
            [
                pack_mask(path_wildcards | (0 if byte == ord("?") else host_wildcards))
                for byte in range(256)
            ]
        )
        self._firsts = pack_mask(start_mask)
        self._lasts = pack_mask(accept_mask)
        self._no_match = pack_mask(1 << len(rule_by_bit))
        self._owners = np.array([*rule_by_bit, len(rules)])

    def first_match(self, urls: pa.Array) -> np.ndarray:
        """Return the index of the first matching rule for each URL, or the number of rules if none matches."""
        data, bounds = to_byte_buffer(urls)
        lengths = np.diff(bounds)
        matches = np.empty(len(urls), np.int64)
        longest_first = np.argsort(-lengths)
        chunk_size = max(_STATE_WORDS // len(self._firsts), 1)
        for start in range(0, len(urls), chunk_size):
            chunk = longest_first[start : start + chunk_size]
            accepted = (
                self._run(data, bounds[chunk], lengths[chunk]) & self._lasts
                | self._no_match
            )
            matches[chunk] = self._owners[
                np.unpackbits(
                    accepted.view(np.uint8), axis=1, bitorder="little"
                ).argmax(axis=1)
            ]
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        states = np.tile(self._firsts, (len(starts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            byte = data[starts[:num_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stay[byte]
            state |= shifted & self._advance[byte]
        return states


def _globs(rule: Rule) -> Iterator[bytes]:
    for subdomain_prefix in (b"", b"*."):
        yield subdomain_prefix + rule.host.encode().lower() + b"?" + rule.path.encode() + b"*"

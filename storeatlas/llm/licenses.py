"""Detect licence names and notices, including edited ones, with a word-level suffix automaton.

Each text is streamed through an automaton built from all templates, which gives the longest match
ending at each word. Long matches that occur in the same order in the text and in a template are
chained, and a chain that covers enough of the template is reported as a span. The scan is a
single pass with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from storeatlas.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    map_column,
    split_words,
    sanitized_text,
)
from storeatlas.llm.license_texts import TEMPLATES, Template
from storeatlas.llm.suffix_automaton import SuffixAutomaton

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

SPANS_SCHEMA = "array<struct<start long, end long, label string, coverage double, is_name boolean>>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a text against a licence notice. All lengths are in words."""

    min_match: int = 4
    max_gap: int = 25
    min_coverage: float = 0.3
    # Minimum matched words per chain. Shorter templates must match in full.
    min_words: int = 12


class MatchChain(NamedTuple):
    """A chain of ordered matches: its text span, template end position and matched word count."""

    start: int
    end: int
    template_end: int
    matched: int


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_words` and the licence `spans`, in text order, for every row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each span has
    `start` and `end` word positions, a `label`, its template `coverage`, and `is_name`. Every
    occurrence of a name is reported. For overlapping notices only the best match is kept, with
    ties going to the earlier template. A null or empty text has no words and no spans.
    """
    scanner = LicenseScanner(templates, config)
    return map_column(
        documents, sanitized_text(), scanner.scan, f"n_words long, spans {SPANS_SCHEMA}"
    )


class LicenseScanner:
    """Matches texts against a suffix automaton of templates and chains the matches into spans."""

    def __init__(self, templates: Sequence[Template], config: MatchConfig):
        self._templates = list(templates)
        self._matching = config
        words, offsets = _words(
            pa.array([template.text for template in templates], pa.string())
        )
        encoded = pc.dictionary_encode(words)
        self._vocabulary = encoded.dictionary
        sequences = np.split(encoded.indices.to_numpy().astype(np.int64), offsets[1:-1])
        self._sizes = list(map(len, sequences))
        if min(config.min_match, *self._sizes) < 2:
            raise ValueError("templates and matches need at least two words")
        self._whole_only = [
            template.is_name or size <= config.min_words
            for template, size in zip(templates, self._sizes)
        ]
        self._automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])
        self._pairs = np.unique(
            np.concatenate([self._paired(words) for words in sequences])
        )
        self._short_openers = [
            words[0] for words in sequences if len(words) < config.min_match
        ]

    def scan(self, texts: pa.Array) -> list:
        """Return the word count and licence spans of each text."""
        words, offsets = _words(texts)
        word_ids = (
            pc.index_in(words, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        matches = defaultdict(lambda: defaultdict(list))
        for start, stop in self._stretches(word_ids, offsets):
            text_idx = int(np.searchsorted(offsets, start, "right")) - 1
            offset = start - int(offsets[text_idx])
            for template_idx, match in self._matches(
                word_ids[start:stop].tolist(), offset
            ):
                matches[text_idx][template_idx].append(match)
        spans = [
            self._spans(matches[i]) if i in matches else [] for i in range(len(texts))
        ]
        return [np.diff(offsets), spans]

    def _paired(self, word_ids: np.ndarray) -> np.ndarray:
        """Encode each word bigram as a single integer."""
        return word_ids[:-1] * (len(self._vocabulary) + 1) + word_ids[1:]

    def _stretches(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the candidate word ranges that may contain a match.

        A match cannot contain a bigram that appears in no template, so the automaton restarts at
        such bigrams. This prefilter skips nearly all of a typical text.
        """
        known_bigram = np.zeros(len(word_ids) + 1, np.int8)
        known_bigram[1:-1] = np.isin(self._paired(word_ids), self._pairs)
        known_bigram[offsets] = 0
        edges = np.diff(known_bigram)
        starts = np.flatnonzero(edges > 0)
        stops = np.flatnonzero(edges < 0) + 1
        short_starts = np.flatnonzero(np.isin(word_ids, self._short_openers))
        may_match_short = np.searchsorted(short_starts, starts) < np.searchsorted(
            short_starts, stops
        )
        is_candidate = may_match_short | (stops - starts >= self._matching.min_match)
        return zip(starts[is_candidate].tolist(), stops[is_candidate].tolist())

    def _matches(
        self, word_ids: list[int], offset: int
    ) -> Iterator[tuple[int, MatchChain]]:
        """Return maximal long matches, plus full matches of names and short templates."""
        longest = {}
        min_length = min(self._matching.min_match, *self._sizes)
        statistics = self._automaton.matching_statistics(word_ids)
        for end, (length, state) in enumerate(statistics, offset + 1):
            for template_idx, template_end, size in self._automaton.occurrences(
                length, state, min_length
            ):
                full_size = self._sizes[template_idx]
                if size >= (
                    full_size
                    if self._whole_only[template_idx]
                    else self._matching.min_match
                ):
                    match = MatchChain(end - size, end, template_end, size)
                    longest[template_idx, match.start, template_end - size] = match
        return (
            (template_idx, match) for (template_idx, _, _), match in longest.items()
        )

    def _chains(self, matches: list[MatchChain]) -> list[MatchChain]:
        """Return the chain with the most matched words ending at each match."""
        chains: list[MatchChain] = []
        for match in sorted(matches, key=lambda match: match.end):
            best = match
            for chain in reversed(chains):
                if match.start - chain.end > self._matching.max_gap:
                    break
                gain = min(
                    match.matched,
                    match.end - chain.end,
                    match.template_end - chain.template_end,
                )
                if gain > 0 and chain.matched + gain > best.matched:
                    best = match._replace(
                        start=chain.start, matched=chain.matched + gain
                    )
            chains.append(best)
        return chains

    def _spans(self, matches_by_template: dict[int, list[MatchChain]]) -> list[tuple]:
        candidates = []
        for template_idx, matches in matches_by_template.items():
            size, config = self._sizes[template_idx], self._matching
            if not self._whole_only[template_idx]:
                min_matched = max(config.min_words, config.min_coverage * size)
                matches = [
                    chain
                    for chain in self._chains(matches)
                    if chain.matched >= min_matched
                ]
            candidates += (
                (-chain.matched, size, template_idx, chain) for chain in matches
            )

        spans, covered = [], set()
        for _, size, template_idx, chain in sorted(candidates):
            label, _, is_name = self._templates[template_idx]
            positions = () if is_name else range(chain.start, chain.end)
            if covered.isdisjoint(positions):
                covered.update(positions)
                spans.append(
                    (chain.start, chain.end, label, chain.matched / size, is_name)
                )
        return sorted(spans)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(WORD_TRANSLATION_TABLE), np.uint8
    )
    return split_words(from_byte_buffer(normalized, offsets, pa.string()))

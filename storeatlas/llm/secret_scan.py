"""Detect and redact credentials using regex rules and formats inferred from examples.

The rules match explicit patterns such as `password = ...`. Their matches in a corpus also serve
as labelled examples, alongside synthetic samples of public token layouts. Each kind of example is
generalised into a probabilistic automaton. Every long run of credential characters is then scored
by the likelihood ratio between a format and the corpus's background model. No text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeatlas.llm.batches import (
    to_byte_buffer,
    chunks,
    map_column,
    unique_column_name,
    sanitized_text,
)
from storeatlas.llm.secret_formats import (
    NUM_SYMBOLS,
    BackgroundModel,
    CredentialFormat,
    count_pairs,
    generate_synthetic_credentials,
)


class Rule(NamedTuple):
    """A regex whose trailing capture group is a secret if it has at least `shortest` characters."""

    kind: str
    pattern: re.Pattern
    shortest: int = 0


ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII), shortest=6),
    Rule("access", re.compile(r"(AKIA[A-Z0-9]{16,})")),
    Rule("hex", re.compile(r"([0-9a-f]{24,})")),
)
INFERRED_KIND = "grammar"
CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")

MIN_BITS = 16.0
MIN_EXAMPLES = 20
MAX_EXAMPLES = 500
MAX_EXAMPLE_CHARS = 512
MAX_KINDS = 200
PLACEHOLDER = "[REDACTED]"
SPANS_SCHEMA = "array<struct<kind string, start long, end long, format string, bits double, lead long>>"


class Span(NamedTuple):
    """A match's offsets in code points. Inferred matches also have a format and log odds.

    The first `lead` characters are a prefix, such as `password = `, and not part of the secret.
    """

    kind: str
    start: int
    end: int
    format: str | None = None
    bits: float | None = None
    lead: int = 0

    @property
    def secret(self) -> tuple[int, int]:
        """The start and end offsets of the secret, excluding the prefix."""
        return self.start + self.lead, self.end


@dataclass(frozen=True)
class SecretModel:
    """Inferred formats that flag candidates with a likelihood ratio of at least `2 ** min_bits`."""

    formats: Sequence[CredentialFormat]
    background: BackgroundModel
    min_bits: float = MIN_BITS

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans sorted by start, then by rule order with inferred spans last."""
        spans_by_row = _find_rule_spans(texts)
        for row, text in _iter_matching_texts(texts, CANDIDATE_PATTERN):
            covered = bytearray(len(text))
            for span in spans_by_row[row]:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
            for span in sorted(self._scored(text), key=lambda span: -span.bits):
                if not all(covered[span.start : span.end]):
                    covered[span.start : span.end] = b"\1" * (span.end - span.start)
                    spans_by_row[row].append(span)
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]

    def _scored(self, text: str) -> Iterator[Span]:
        for match in CANDIDATE_PATTERN.finditer(text):
            for fmt in self.formats:
                for start, value in fmt.candidates(text, *match.span()):
                    format_bits = fmt.automaton.bits(value)
                    if format_bits == math.inf or _is_word_or_number(value):
                        continue
                    if (
                        log_odds := self.background.bits(value) - format_bits
                    ) >= self.min_bits:
                        yield Span(
                            INFERRED_KIND, start, start + len(value), fmt.kind, log_odds
                        )


def fit_secret_model(
    documents: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> SecretModel:
    """Fit formats on `credentials` (`kind`, `value`) and a background model on all `documents`.

    By default the credentials are the rule matches in the documents. Each kind is fitted on a
    sample of at most `max_examples` distinct values of up to `MAX_EXAMPLE_CHARS`, and requires
    `MIN_EXAMPLES`. Null kinds and values are ignored. The public layouts are always learned.
    """
    if credentials is None:
        credentials = extract_labelled_credentials(documents)
    examples = defaultdict(list, generate_synthetic_credentials())
    for kind, value in _sample_credentials(credentials, max_examples):
        examples[kind].append(value)
    formats = [
        CredentialFormat.learn(kind, values)
        for kind, values in sorted(examples.items())
        if len(values) >= MIN_EXAMPLES
    ]
    return SecretModel(formats, BackgroundModel(_count_symbol_bigrams(documents)))


def extract_labelled_credentials(documents: DataFrame) -> DataFrame:
    """Return the `kind` and `value` of every rule match."""

    def extract_values(texts: pa.Array) -> list[list]:
        matches_by_row = _find_rule_spans(texts)
        for row, spans in enumerate(matches_by_row):
            text = texts[row].as_py() if spans else ""
            matches_by_row[row] = [
                (span.kind, text[slice(*span.secret)]) for span in spans
            ]
        return [matches_by_row]

    schema = "found array<struct<kind string, value string>>"
    return map_column(
        documents, sanitized_text(), extract_values, schema, keep=()
    ).selectExpr("inline(found)")


def find_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Return `doc_id` and `spans`, an array of `Span` structs, for every row.

    Each rule yields its leftmost non-overlapping matches; spans of different kinds may overlap.
    The 'grammar' kind adds matches not covered by the rules. A null or empty text has no spans.
    """
    return map_column(
        documents,
        sanitized_text(),
        lambda texts: [model.spans(texts)],
        f"spans {SPANS_SCHEMA}",
    )


def redact_secrets(
    documents: DataFrame, model: SecretModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, keeping all rows and columns.

    Prefixes such as `password = ` are preserved, and overlapping secrets share one placeholder.
    Null texts and texts without secrets are unchanged.
    """

    def redact_text(text: str, spans: list[Span]) -> str:
        segments, position = [], 0
        for start, end in sorted(span.secret for span in spans):
            if start >= position:
                segments.append(text[position:start])
            position = max(position, end)
        return placeholder.join([*segments, text[position:]])

    def redact_batch(texts: pa.Array) -> list[list]:
        texts_with_spans = zip(texts, model.spans(texts))
        return [
            [
                redact_text(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    redacted_col = unique_column_name(documents, "changed")
    redacted_df = map_column(
        documents, sanitized_text(), redact_batch, f"{redacted_col} string", ["*"]
    )
    return redacted_df.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _find_rule_spans(texts: pa.Array) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, pattern, min_length in RULES:
        for row, text in _iter_matching_texts(texts, pattern):
            spans_by_row[row] += (
                Span(kind, *match.span(), lead=match.start(1) - match.start())
                for match in pattern.finditer(text)
                if len(match[1]) >= min_length
            )
    return spans_by_row


def _iter_matching_texts(
    texts: pa.Array, pattern: re.Pattern
) -> Iterator[tuple[int, str]]:
    """Return matching (index, text) pairs, using a vectorised filter to limit Python overhead."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern.pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _is_word_or_number(value: str) -> bool:
    """Detect likely false positives: numbers, lowercase words or few distinct characters."""
    return (
        value.isdigit() or (value.isalpha() and value.islower()) or len(set(value)) < 6
    )


def _sample_credentials(
    credentials: DataFrame, max_examples: int
) -> list[tuple[str, str]]:
    """Hash values into `max_examples` buckets per kind and keep one value per bucket."""
    sample = (
        credentials.filter(
            f"kind IS NOT NULL AND length(value) BETWEEN 1 AND {MAX_EXAMPLE_CHARS}"
        )
        .groupBy("kind", F.expr(f"pmod(xxhash64(value), {max_examples})"))
        .agg(F.expr("min(struct(xxhash64(value), value)).value AS value"))
        .select("kind", "value")
        .take(MAX_KINDS * max_examples + 1)
    )
    if len({kind for kind, _ in sample}) > MAX_KINDS:
        raise ValueError(f"credentials have more than {MAX_KINDS} kinds")
    return sample


def _count_symbol_bigrams(documents: DataFrame) -> np.ndarray:
    """Return a fixed-size matrix of symbol bigram counts across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_SYMBOLS**2, np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                counts += count_pairs(to_byte_buffer(batch["text"][chunk])[0])
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "times": counts[counts > 0]}
        )

    texts_df = documents.select(F.concat(sanitized_text(), F.lit(" ")).alias("text"))
    totals_df = (
        texts_df.mapInArrow(count_partition, "pair long, times long")
        .groupBy("pair")
        .sum("times")
    )
    bigram_counts = np.zeros((NUM_SYMBOLS, NUM_SYMBOLS))
    for bigram, count in totals_df.collect():
        bigram_counts.flat[bigram] = count
    return bigram_counts

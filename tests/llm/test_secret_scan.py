"""Tests for secret detection and redaction. All credentials are fake."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from storeatlas.llm import queries, secret_scan
from storeatlas.llm.grammar import infer_automaton
from storeatlas.llm.secret_formats import generate_synthetic_credentials
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_EDGE_CASES = [
    "é👩 PassWord\" :  'made-up.1' token=short apikey=abcdef",
    "token=token=abcdef secret=passwd: hidden-by-the-first token=token :failing-match-consumes",
    "toKen=abcdefgh ſecret=abcdefgh token\t=abcdefgh",
    f"AKIA{'X' * 15} xAKIAAKIA{'1' * 30}abc {'a' * 23} z{'0f' * 12}z",
    f"api_key = {'0123456789abcdef' * 2} secret:AKIA{'EXAMPLE0' * 2}",
]


def reference_scan(doc_id, text):
    spans_by_kind = [
        [
            m.span()
            for m in re.finditer(ASSIGNMENT_PATTERN, text or "", re.I | re.A)
            if len(m[2]) >= 6
        ],
        [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20],
        [m.span() for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24],
    ]
    spans = sorted(
        (start, kind, end) for kind in range(3) for start, end in spans_by_kind[kind]
    )
    serialized = ",".join(
        f"{['assign', 'access', 'hex'][k]}:{start}:{end}" for start, k, end in spans
    )
    return doc_id, *map(len, spans_by_kind), sha256(serialized.encode()).hexdigest()


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return secret_scan.fit_secret_model(
        queries.read_table(spark, corpus_dir, "documents")
    )


def test_inference_recovers_generating_automaton():
    rng, examples = random.Random(0), []
    for _ in range(2000):
        examples.append("k-")
        while rng.random() < 0.75:
            examples[-1] += "a" + rng.choice("01")
    automaton = infer_automaton(examples)
    assert len(automaton.transitions) == 4
    assert automaton.bits("k-a0a1") == pytest.approx(
        -math.log2(0.375**2 * 0.25), abs=0.15
    )
    assert automaton.bits("k-" + "a1" * 100) < automaton.bits("k-aa") == math.inf
    for state in automaton.transitions:
        assert sum(2**-bits for _, bits in state.values()) == pytest.approx(1)


@pytest.mark.parametrize("kind", generate_synthetic_credentials(1))
def test_detects_unseen_tokens_in_known_formats_without_keyword(model, kind):
    tokens = generate_synthetic_credentials(50, seed=1)[kind]
    spans_per_text = model.spans(
        pa.array([f"é https://example.test/?k={token}. More" for token in tokens])
    )
    hits = [
        (26, 26 + len(t), kind) in [s[1:4] for s in spans]
        for t, spans in zip(tokens, spans_per_text)
    ]
    assert sum(hits) >= 47


def test_no_false_positives_on_ordinary_long_words(model):
    texts = [
        generate_text(5000, 1),
        "Donaudampfschifffahrtsgesellschaftskapitaen AbstractSingletonProxyFactoryBeanConfigurer",
        "4111111111111111 2025-11-10T06.00.00.000000Z",
        "/usr/local/lib/python3.13/site-packages/numpy",
        "ASIAPACIFICCOOPERATIONFORUM npm_config_registry_url_for_all_the_packages "
        + "-" * 80,
    ]
    assert model.spans(pa.array(texts)) == [[]] * len(texts)


def test_learns_format_from_rule_labeled_credentials(spark):
    rng = random.Random(1)
    tokens = [
        "acme_" + "".join(rng.choices("GHJKMNPQRS23456789", k=22)) for _ in range(81)
    ]
    rows = [
        (n, f"{generate_text(30, n)} token = {token}")
        for n, token in enumerate(tokens[1:], 1)
    ]
    documents_df = make_documents_df(
        spark, [*rows, (0, f"see {tokens[0]} or acme_corporation_annual_report")]
    )
    secrets_df = secret_scan.find_secrets(
        documents_df, secret_scan.fit_secret_model(documents_df)
    )
    (span,) = secrets_df.filter("doc_id = 0").first().spans
    assert span[:4] == ("grammar", 4, 31, "assign")


def test_query_reports_all_rule_matches_without_false_positives(
    spark, tmp_path, corpus
):
    rows = [
        *corpus.items(),
        *EDGE_CASE_ROWS,
        *enumerate(SECRET_EDGE_CASES, -len(SECRET_EDGE_CASES)),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.scan_secrets(spark, str(tmp_path)).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        reference_scan(*row) for row in rows
    )
    for row in actual:
        rule_spans = ",".join(
            span for span in row.spans.split(",") if "grammar" not in span
        )
        assert sha256(rule_spans.encode()).hexdigest() == row.base_sha256
        if row.spans != rule_spans and row.doc_id in corpus:
            assert re.search("[0-9A-F]{32}", corpus[row.doc_id])


def test_span_covers_full_assignment_and_locates_secret_value(model):
    text = f"see {SECRET_EDGE_CASES[4]}"
    assignment_span, hex_span, *_ = model.spans(pa.array([text]))[0]
    assert (
        text[assignment_span.start : assignment_span.end]
        == f"api_key = {'0123456789abcdef' * 2}"
    )
    assert assignment_span.secret == hex_span.secret == (14, 46)


def test_redaction_changes_secrets_only(spark, model):
    input_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (99, f"é {SECRET_EDGE_CASES[4]} end")]
    )
    redacted_df = secret_scan.redact_secrets(input_df, model)
    assert redacted_df.columns == input_df.columns
    assert Counter(row[:2] for row in redacted_df.collect()) == Counter(
        [*EDGE_CASE_ROWS, (99, "é api_key = [REDACTED] secret:[REDACTED] end")]
    )


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        secret_scan.find_secrets(
            empty_df, secret_scan.fit_secret_model(empty_df)
        ).collect()
        == []
    )

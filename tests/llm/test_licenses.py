from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from storeatlas.llm import queries
from storeatlas.llm.license_texts import NOTICES, TEMPLATES
from storeatlas.llm.licenses import LicenseScanner, MatchConfig, find_licenses
from storeatlas.llm.suffix_automaton import SuffixAutomaton
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    generate_text,
)

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=10)


def find_notices(text: str) -> list[tuple]:
    _, (spans,) = LicenseScanner(TEMPLATES, MatchConfig()).scan(pa.array([text]))
    return [span[:4] for span in spans if not span[4]]


def reference_scan(doc_id, text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    labels_by_start = {
        start: label
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    }
    start_range = min(labels_by_start, default=None), max(labels_by_start, default=None)
    return (
        doc_id,
        len(words),
        len(labels_by_start),
        *start_range,
        ",".join(sorted(set(labels_by_start.values()))),
    )


@given(
    st.lists(SEQUENCES, min_size=1, max_size=4),
    st.lists(st.integers(0, 3), max_size=15),
)
def test_matching_statistics_and_occurrences_equal_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (length, state) in enumerate(automaton.matching_statistics(text), 1):
        longest_matches = {
            (seq_index, seq_end): size
            for seq_index, sequence in enumerate(sequences)
            for seq_end in range(1, len(sequence) + 1)
            for size in range(1, min(end, seq_end) + 1)
            if sequence[seq_end - size : seq_end] == text[end - size : end]
        }
        assert length == max(longest_matches.values(), default=0)
        assert sorted(automaton.occurrences(length, state, 2)) == [
            (*position, size) for position, size in longest_matches.items() if size >= 2
        ]


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.label)
def test_distinguishes_each_notice_from_similar_licenses(notice):
    ((start, _, label, coverage),) = find_notices(
        f"{generate_text(50, 1)} {notice.text} {generate_text(50, 2)}"
    )
    assert (start, label, coverage) == (50, notice.label, 1.0)


def test_edited_notice_matches_as_single_span():
    words = re.findall(r"\w+", NOTICES[0].text.upper())
    edited = words[:20] + ["invented", "insertion"] + words[20:40] + words[45:]
    assert find_notices("\n# ".join(edited)) == [
        (0, len(edited), "mit", 1 - 5 / len(words))
    ]


def test_matches_repeated_notices_separately_and_ignores_scattered_phrases():
    words = NOTICES[0].text.split()
    assert [span[2:] for span in find_notices(" ".join(words * 50))] == [
        ("mit", 1.0)
    ] * 50
    chunks = [" ".join(words[start : start + 8]) for start in range(0, len(words), 8)]
    assert find_notices(f" {generate_text(40, 3)} ".join(chunks)) == []
    assert find_notices(" x ".join(reversed(chunks))) == []


def test_query_finds_all_license_names_in_corpus_and_edge_cases(
    spark, tmp_path, corpus
):
    rows = [*corpus.items(), *EDGE_CASE_ROWS]
    rows += [(60, "the MIT"), (61, "license of mit licenses, émit license")]
    rows += [
        (
            62,
            "MIT_License;mit\nLICENSE lesser General-Public License apache mit license",
        )
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.scan_licenses(spark, str(tmp_path))
    actual = result_df.collect()
    assert Counter(row[:6] for row in actual) == Counter(
        reference_scan(*row) for row in rows
    )
    assert {"cc-by-nc", "proprietary"} <= {row.labels for row in actual}
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_empty_input_and_null_text(spark):
    assert find_licenses(make_documents_df(spark, []), TEMPLATES).collect() == []
    assert [
        *map(tuple, find_licenses(make_documents_df(spark, [(1, None)])).collect())
    ] == [(1, 0, [])]

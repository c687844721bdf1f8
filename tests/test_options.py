"""Test options and side effects not covered by running the queries with their defaults."""

from __future__ import annotations

from storeatlas.history import upkeep
from storeatlas.quality import expectations as expect
from storeatlas.queries import build_store_chain, history, quality
from storeatlas.rules import Rules
from tests.support import (
    SqlModel,
    assert_same_rows,
    create_df,
    to_sorted_tuples,
    parse_utc,
)


def test_as_of_supports_inclusive_valid_to(spark, odd_dir):
    inclusive_df = history.stores_as_of(spark, odd_dir, include_ending=True)
    expected = SqlModel(odd_dir).select(
        "FROM dim_magasin WHERE TIMESTAMPTZ '2024-06-01 00:00:00+00'"
        " BETWEEN valid_from AND coalesce(valid_to, 'infinity')"
    )
    assert_same_rows(inclusive_df, expected)
    assert len(expected) > history.stores_as_of(spark, odd_dir).count()


def test_row_count_bounds_are_configurable(spark, odd_dir):
    report_df = quality.check_dimension_rules(
        spark, odd_dir, Rules(min_rows=330, max_rows=330)
    )
    assert to_sorted_tuples(
        report_df.filter("rule = 'row_count'").select("status")
    ) == [("pass",)]


def test_thresholds_propagate_to_every_step(spark, odd_dir):
    rules = Rules(correct_above_km=200.0, duplicate_similarity=1.0, name_similarity=0.6)
    chain = build_store_chain(spark, odd_dir, rules=rules)
    corrected_df = chain.validated.filter("coords_corrigees")
    assert corrected_df.selectExpr("min(distance_gps_vs_commune)").first()[0] > 200
    min_scores = (
        chain.enrich()
        .selectExpr("min(merge_name_similarity)", "min(similarity_score)")
        .first()
    )
    assert min_scores[0] == 1 and min_scores[1] > 0.6


def test_archive_cutoff_handles_leap_day(spark):
    rows = [(False, parse_utc("2022-02-27 23:59")), (False, parse_utc("2022-02-28"))]
    versions_df = create_df(spark, rows, "is_current boolean, valid_to timestamp")
    assert_same_rows(
        versions_df.filter(upkeep.is_expired(parse_utc("2024-02-29"), years=2)),
        rows[:1],
    )


def test_expectations_on_arbitrary_schema(spark):
    df = create_df(
        spark,
        [(1, "a"), (1, "it's"), (9, None), (None, "b"), (None, "a")],
        "n int, s string",
    )
    rules = [
        expect.not_null("n", where="s = 'a'"),
        expect.unique("n"),
        expect.between("n", 1, 8, severity=expect.WARN),
        expect.accepted_values("s", ["a", "b", "it's"]),
        expect.row_count(5, 5),
    ]
    assert_same_rows(
        expect.verdicts(df, rules).select("rule", "failures", "status"),
        [
            ("not_null", 1, "error"),
            ("unique", 1, "error"),
            ("between", 1, "warn"),
            ("accepted_values", 0, "pass"),
            ("row_count", 0, "pass"),
        ],
    )
    violations_df = expect.failing_rows(df, rules, "n", "s").select("n", "s", "rule")
    assert_same_rows(violations_df, [(None, "a", "not_null"), (9, None, "between")])

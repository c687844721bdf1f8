from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storeatlas.llm import sieve


def pick_multiples_of_three(spark, key_count, **options):
    """Select from skewed input: keys below 100 are duplicated and a third of rows have key 0."""
    df = spark.range(key_count * 3 // 2).selectExpr(
        f"CASE WHEN id < {key_count + 100} THEN id % {key_count} ELSE 0 END AS key",
        "id AS sieve",
        "'extra' AS copy",
    )
    keys_df = spark.range(0, key_count + 30, 3)
    return sieve.select_one_row_per_key(
        df, F.col("key"), df.select("key"), keys_df.union(keys_df), **options
    )


def test_result_is_independent_of_filter_size(spark):
    large_filter_rows, small_filter_rows, no_filter_rows = (
        sorted(pick_multiples_of_three(spark, 15_000, max_bitmaps=size).collect())
        for size in (sieve.MAX_BITMAPS, 1, 0)
    )
    assert [row.key for row in large_filter_rows] == list(range(0, 15_000, 3))
    assert large_filter_rows[0].asDict().keys() == {"key", "sieve", "copy"}
    assert large_filter_rows == small_filter_rows == no_filter_rows


def test_few_rows_require_exact_join(spark, monkeypatch):
    monkeypatch.setattr(
        sieve, "_joined", lambda df, keys_df: df.drop(*keys_df.columns).limit(0)
    )
    assert 0.98 * 5000 < pick_multiples_of_three(spark, 15_000).count() < 5000


@pytest.mark.parametrize("max_bitmaps", [0, 1])
def test_empty_input(spark, max_bitmaps):
    empty_df = spark.range(0)
    assert (
        sieve.select_one_row_per_key(
            empty_df, F.col("id"), empty_df, empty_df, max_bitmaps
        ).collect()
        == []
    )

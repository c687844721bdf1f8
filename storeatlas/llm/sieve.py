"""Filter and deduplicate wide rows by key with minimal shuffling.

Two Bloom filters are broadcast: one of keys to keep, and one of keys with a row to drop. A row
matching only one filter is kept or dropped map-side. Only rows matching both (duplicates and false
positives) are shuffled into an exact join. The filters never affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeatlas.llm.batches import unique_column_name
from storeatlas.session import materialize_as_parquet

# Each filter is a table of Spark's 4 KB bitmaps, so the two filters take at most 64 MB.
BITMAP_BITS = 2**15
MAX_BITMAPS = 2**13
BITS_PER_KEY = 3

# Keys per bitmap that give false positive rates of 0.5% and 50%, respectively.
TARGET_KEYS_PER_BITMAP = 2**11
SATURATION_THRESHOLD = 2**14


def select_one_row_per_key(
    rows: DataFrame,
    key: Column,
    all_keys: DataFrame,
    selected_keys: DataFrame,
    max_bitmaps: int = MAX_BITMAPS,
) -> DataFrame:
    """Return exactly one row, with all its columns, for each value of `key` in `selected_keys`.

    `all_keys` holds the key of every row, including duplicates. It and `selected_keys` each have
    one non-null column. Ties between rows with the same key are broken arbitrarily but
    deterministically. If the keys would saturate `max_bitmaps` bitmaps, all rows use the exact join.
    """
    key_stats_df = materialize_as_parquet(
        all_keys.toDF("key")
        .selectExpr("key", "1 AS copies", "false AS wanted")
        .union(selected_keys.toDF("key").selectExpr("key", "0", "true"))
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"), F.max("wanted").alias("wanted"))
    )
    key_col = unique_column_name(rows, "key")
    bloom_col = unique_column_name(rows, "sieve")
    keyed_df = rows.withColumn(key_col, key)
    keep_keys_df = key_stats_df.filter("wanted").select("key").toDF(key_col)
    if (num_keys := key_stats_df.count()) >= max_bitmaps * SATURATION_THRESHOLD:
        return _joined(keyed_df, keep_keys_df)

    num_bitmaps = min(max_bitmaps, num_keys // TARGET_KEYS_PER_BITMAP + 1)
    filters_df = F.broadcast(
        _build_bloom_filters(key_stats_df, num_bitmaps).select(
            F.struct("*").alias(bloom_col)
        )
    )
    join_condition = F.expr(
        f"{_bitmap_index(key_col, num_bitmaps)} = {bloom_col}.bitmap"
    )
    candidates_df = keyed_df.join(filters_df, join_condition).filter(
        _might_contain(f"{bloom_col}.keep", key_col)
    )
    needs_exact_join = _might_contain(f"{bloom_col}.lose", key_col)
    confirmed_df = candidates_df.filter(~needs_exact_join).drop(bloom_col, key_col)
    return confirmed_df.union(
        _joined(candidates_df.filter(needs_exact_join).drop(bloom_col), keep_keys_df)
    )


def _joined(keyed_df: DataFrame, keep_keys_df: DataFrame) -> DataFrame:
    """Deduplicate by key and join. Duplicates are pruned before one shuffle that the join reuses."""
    (key_col,), rank_col = keep_keys_df.columns, unique_column_name(keyed_df, "copy")
    return (
        keyed_df.withColumn(rank_col, F.xxhash64(F.struct("*").cast("string")))
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .join(keep_keys_df.hint("merge"), key_col)
        .drop(key_col, rank_col)
    )


def _build_bloom_filters(key_stats_df: DataFrame, num_bitmaps: int) -> DataFrame:
    """Build both filters. Shuffling distinct keys has no skew and costs less than partial bitmaps."""
    bits_expr = f"array({', '.join(_bit_positions('key'))}) AS bits"
    return (
        key_stats_df.selectExpr(
            f"{_bitmap_index('key', num_bitmaps)} AS bitmap",
            bits_expr,
            "wanted",
            "copies",
        )
        .repartition("bitmap")
        .withColumn("bit", F.explode("bits"))
        .groupBy("bitmap")
        .agg(
            F.expr("bitmap_construct_agg(bit) FILTER (WHERE wanted) AS keep"),
            F.expr(
                "bitmap_construct_agg(bit) FILTER (WHERE NOT wanted OR copies > 1) AS lose"
            ),
        )
    )


def _bitmap_index(key: str, num_bitmaps: int) -> str:
    return f"pmod(xxhash64({key}), {num_bitmaps})"


def _bit_positions(key: str) -> list[str]:
    return [
        f"pmod(xxhash64({key}, {salt}), {BITMAP_BITS})" for salt in range(BITS_PER_KEY)
    ]


def _might_contain(bitmap: str, key: str) -> Column:
    bit_checks = (
        f"getbit(int(conv(hex(substr({bitmap}, {bit} DIV 8 + 1, 1)), 16, 10)), {bit} % 8) = 1"
        for bit in _bit_positions(key)
    )
    return F.expr(" AND ".join(bit_checks))

"""Broadcast size checks, repartitioning and joins for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeatlas.functions.sql import struct
from storeatlas.session import task_count

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def collect_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect `rows` as an Arrow table, or return None if they exceed the broadcast limits.

    The first pass fetches only the size of any row that exceeds its share of the byte limit, so
    the driver never receives more than the limit.
    """
    row = F.struct("*").cast(rows.schema.toNullable())
    row_bytes = F.octet_length(row.cast("string"))
    row_if_small = F.when(row_bytes <= MAX_BROADCAST_BYTES // (max_rows + 1), row)
    sizes, collected = (
        rows.select(row_bytes, row_if_small).limit(max_rows + 1).toArrow().columns
    )
    if len(sizes) > max_rows or sizes.to_numpy().sum() > MAX_BROADCAST_BYTES:
        return None
    if collected.null_count:
        return rows.toArrow()
    return pa.Table.from_struct_array(collected.combine_chunks())


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition round-robin, ahead of work that costs far more per row than a shuffle."""
    return rows.repartition(task_count(rows.sparkSession))


def repartition_by_range(rows: DataFrame, key: str) -> DataFrame:
    """Like `repartition_evenly`, but co-locate rows by `key` as far as partition balance allows.

    The input is scanned twice, first to sample the partition boundaries.
    """
    sort_keys = F.xxhash64(F.expr(key)), F.xxhash64(*rows.columns)
    return rows.repartitionByRange(task_count(rows.sparkSession), *sort_keys)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed `rows` to a `table` with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only when both sides are shuffled for the
    join itself, and a table just aggregated on `keys` would skip that shuffle. Using a single
    struct as the join key forces it.
    """
    join_key = f"{struct(keys)} AS _key"
    keyed = table.selectExpr(
        join_key, *(column for column in table.columns if column not in keys)
    )
    return rows.selectExpr(join_key, "*").join(keyed, "_key", how).drop("_key")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the first row per key by `order_by` (ascending, nulls first), plus any `aggregates`.

    Partial aggregation runs before the shuffle, so skewed keys add no cost.
    """
    payload = struct(column for column in rows.columns if column not in keys)
    sortable = struct(
        [*(f"{expr} AS _{i}" for i, expr in enumerate(order_by)), f"{payload} AS kept"]
    )
    grouped = rows.groupBy(*keys).agg(
        F.expr(f"min({sortable}).kept AS _first"), *map(F.expr, aggregates)
    )
    output_columns = (
        column if column in keys else f"_first.{column}" for column in rows.columns
    )
    return grouped.selectExpr(*output_columns, *grouped.columns[len(keys) + 1 :])


class HotKeys:
    """Skewed keys that need a separate query plan. Falsy if there are none, the usual case."""

    def __init__(self, keys: DataFrame):
        collected = collect_if_small(keys)
        self._any = collected is None or collected.num_rows > 0
        self._keys = keys
        if collected is not None and self._any:
            self._keys = F.broadcast(
                keys.sparkSession.createDataFrame(collected, keys.schema)
            )

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], max_rows: int) -> HotKeys:
        """Find the keys that have more than `max_rows` rows."""
        return cls(
            rows.groupBy(*keys).count().filter(f"count > {max_rows}").drop("count")
        )

    def __bool__(self) -> bool:
        return self._any

    def only(self, rows: DataFrame) -> DataFrame:
        """Return only the rows that have a hot key."""
        return lookup(rows, self._keys, self._keys.columns, "left_semi")

    def without(self, rows: DataFrame) -> DataFrame:
        """Filter out the rows that have a hot key."""
        return (
            lookup(rows, self._keys, self._keys.columns, "left_anti") if self else rows
        )

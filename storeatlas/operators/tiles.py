"""Co-partition the two sides of a join without materializing the row pairs of each key.

A tile is the group of rows that share a join key. A skewed key is salted on both sides into a grid
of tiles, so that each left-right pair still occurs in exactly one tile. The grid is capped at a few
tiles per task, which bounds row replication regardless of input size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from storeatlas.functions.sql import exprs
from storeatlas.session import materialize, task_count

# The partition count scales with the input, so each task sorts at most about this many rows.
ROWS_PER_TASK = 500_000
TILES_PER_TASK = 4

# Pairs are processed in batches of about this size, so their arrays fit in the CPU cache.
PAIRS_PER_BATCH = 2**16

TileFunction = Callable[[pa.Table, np.ndarray], Iterator[pa.Table]]


def nullable_schema(df: DataFrame) -> StructType:
    """Return the schema of `df` as a task outputs it: nullable and without column metadata."""
    return StructType([StructField(f.name, f.dataType) for f in df.schema]).toNullable()


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    input_exprs: Sequence[str],
    tile_func: TileFunction,
    output_schema: StructType,
    rows_per_salt: int,
) -> DataFrame:
    """Apply `tile_func` to all tiles and return the rows it yields. Both sides are scanned twice.

    Each call receives a batch of complete tiles: a table of `is_left` and `input_exprs`, and each
    row's tile index, ascending from 0. A column missing from one side is null on that side.
    Keys must be integers, strings, booleans or datetimes. A row with a null key matches no other.
    """
    combined = left.selectExpr("*", "true AS is_left").unionByName(
        right.selectExpr("*", "false AS is_left"), allowMissingColumns=True
    )
    salted, num_partitions = _salt_rows(combined, keys, rows_per_salt)
    tile_keys = [*keys, "salt"]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches, tile_keys):
            for result in tile_func(
                table, np.cumsum(_is_tile_start(table, tile_keys)) - 1
            ):
                yield from result.to_batches()

    sorted_df = salted.repartition(num_partitions, *tile_keys).sortWithinPartitions(
        *tile_keys
    )
    return sorted_df.selectExpr(*tile_keys, "is_left", *input_exprs).mapInArrow(
        map_partition, output_schema
    )


def pairs_in_ranges(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair the ascending `ids` with each index in their ranges, never splitting an id across batches."""
    sizes = ends - starts
    splits = np.searchsorted(
        np.cumsum(sizes), np.arange(0, sizes.sum(), PAIRS_PER_BATCH), "right"
    )
    for lo, hi in pairwise([*np.unique(np.searchsorted(ids, ids[splits])), len(ids)]):
        counts = sizes[lo:hi]
        offsets = np.repeat(ends[lo:hi] - np.cumsum(counts), counts)
        yield np.repeat(ids[lo:hi], counts), offsets + np.arange(len(offsets))


def _salt_rows(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> tuple[DataFrame, int]:
    """Return the rows replicated per tile with that tile's `salt`, and the partition count."""
    num_tasks = task_count(df.sparkSession)
    max_salts = math.ceil(math.sqrt(TILES_PER_TASK * num_tasks))
    salt_count_exprs = (
        f"least(greatest(ceil({side}_rows / {rows_per_salt}), 1), {max_salts}) AS {side}_salts"
        for side in ("left", "right")
    )
    key_counts = materialize(
        df.groupBy(*keys)
        .agg(
            *exprs(
                "count_if(is_left) AS left_rows", "count_if(NOT is_left) AS right_rows"
            )
        )
        .selectExpr("*", *salt_count_exprs)
    )
    (total_rows,) = key_counts.selectExpr(
        "sum(left_rows * right_salts + right_rows * left_salts)"
    ).first()
    hot_keys = key_counts.filter("left_salts * right_salts > 1").drop(
        "left_rows", "right_rows"
    )

    own_salt_count = "coalesce(if(is_left, left_salts, right_salts), 1)"
    other_salt_count = "coalesce(if(is_left, right_salts, left_salts), 1)"
    salted = (
        df.join(F.broadcast(hot_keys), list(keys), "left")
        .selectExpr(
            "*",
            f"pmod(xxhash64({', '.join(df.columns)}), {own_salt_count}) AS _own",
            f"explode(sequence(0, {other_salt_count} - 1)) AS _other",
        )
        .selectExpr(
            *df.columns,
            f"if(is_left, _own * {max_salts} + _other, _other * {max_salts} + _own) AS salt",
        )
    )
    return salted, max(num_tasks, math.ceil((total_rows or 0) / ROWS_PER_TASK))


def _is_tile_start(table: pa.Table, tile_keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each tile."""
    key_changed = [
        pc.not_equal(table[c][1:], table[c][:-1]).fill_null(True).to_numpy()
        for c in tile_keys
    ]
    return np.concatenate([[True], np.any(key_changed, axis=0)])


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], tile_keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that contain only complete tiles."""
    buffer = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        last_start = np.flatnonzero(_is_tile_start(table, tile_keys))[-1]
        if (
            last_start
            or buffer
            and not buffer[0].select(tile_keys)[:1].equals(table.select(tile_keys)[:1])
        ):
            yield pa.concat_tables([*buffer, table[:last_start]]).combine_chunks()
            buffer = []
        buffer.append(table[last_start:])
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()

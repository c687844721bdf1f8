"""Running aggregates over each key's ordered rows, including keys too large for a single task.

Regular keys use a plain window. Hot keys are range-partitioned into slices that are scanned in
parallel, and each slice's results are then combined with the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeatlas.functions.sql import exprs, struct
from storeatlas.operators.skew import HotKeys, lookup
from storeatlas.session import materialize, task_count

MAX_WINDOW_ROWS = 50_000


@dataclass(frozen=True)
class Scan:
    """An aggregate ('sum', 'max' or 'last') over rows strictly before or after the current row."""

    how: str
    value: str
    backwards: bool = False

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        """Return the scan as a SQL window expression."""
        order_by = ", ".join(
            f"{column} {'DESC' if self.backwards else 'ASC'}" for column in order
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame}"
        window_expr = f"{self.how}({self.value}) OVER ({window})"
        return f"coalesce({window_expr}, 0)" if self.how == "sum" else window_expr

    def total(self, order: Sequence[str]) -> str:
        """Return SQL for the aggregate of a whole slice, which is carried into the next slice."""
        if self.how == "last":
            return f"{'min_by' if self.backwards else 'max_by'}({self.value}, {struct(order)})"
        return f"{self.how}({self.value})"

    def continued(self, partial: str, carried: str) -> str:
        """Return SQL that merges a slice's partial result with the value carried into the slice."""
        if self.how == "sum":
            return f"{partial} + {carried}"
        return (
            f"{'greatest' if self.how == 'max' else 'coalesce'}({partial}, {carried})"
        )


def previous(value: str) -> Scan:
    """Build a scan for the previous row's value (lag). Nullable values must be wrapped in a struct."""
    return Scan("last", value)


def following(value: str) -> Scan:
    """Build a scan for the next row's value (lead), with the same null caveat as `previous`."""
    return Scan("last", value, backwards=True)


def sum_before(value: str) -> Scan:
    """Build a running sum over all preceding rows; 0 for the first row."""
    return Scan("sum", value)


def sum_after(value: str) -> Scan:
    """Build a running sum over all following rows; 0 for the last row."""
    return Scan("sum", value, backwards=True)


def max_before(value: str) -> Scan:
    """Build a running maximum over all preceding rows."""
    return Scan("max", value)


def with_scans(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, Scan],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add one column per scan. The `order` columns must uniquely identify each row within a key."""
    hot_keys = HotKeys.of(rows, keys, max_window_rows)
    scanned = hot_keys.without(rows).selectExpr(
        "*", *(f"{scan.over(keys, order)} AS {name}" for name, scan in scans.items())
    )
    if not hot_keys:
        return scanned
    return scanned.unionByName(_scan_in_slices(hot_keys.only(rows), keys, order, scans))


def _scan_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    partitioned = rows.repartitionByRange(task_count(rows.sparkSession), *keys, *order)
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*keys, "_slice"]

    slice_totals = sliced.groupBy(*slice_keys).agg(
        *exprs(*(f"{scan.total(order)} AS {name}" for name, scan in scans.items()))
    )
    carried = slice_totals.selectExpr(
        *slice_keys,
        *(
            f"{replace(scan, value=name).over(keys, ['_slice'])} AS _carried_{name}"
            for name, scan in scans.items()
        ),
    )
    return lookup(sliced, carried, slice_keys).selectExpr(
        *rows.columns,
        *(
            f"{scan.continued(scan.over(slice_keys, order), f'_carried_{name}')} AS {name}"
            for name, scan in scans.items()
        ),
    )

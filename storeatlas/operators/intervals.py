"""Joins on validity periods that avoid quadratic cost in the number of periods per key.

Periods are half-open intervals: `valid_from` is inclusive and `valid_to` is exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from storeatlas.functions.sql import exprs, struct
from storeatlas.operators.scans import max_before, sum_before, with_scans
from storeatlas.operators.skew import HotKeys, lookup
from storeatlas.session import materialize

# Maximum number of periods per key to collect into an array and search linearly.
MAX_COLLECTED_PERIODS = 256

STARTS_PER_CHUNK = 256


def overlapping_periods(
    periods: DataFrame,
    keys: Sequence[str],
    row_id: str,
    max_listed: int = MAX_COLLECTED_PERIODS,
) -> DataFrame:
    """Return each key's pairs of overlapping periods as `earlier` and `later`.

    Pairs with the same start are excluded. `valid_to` must not be null.
    """
    hot_keys = HotKeys.of(periods, keys, max_listed)
    overlap_condition = "p.valid_from < earlier.valid_to AND earlier.valid_from < least(p.valid_from, p.valid_to)"
    pairs = (
        hot_keys.without(periods)
        .groupBy(*keys)
        .agg(*exprs("collect_list(struct(valid_from, valid_to)) AS listed"))
        .filter("size(listed) > 1")
        .selectExpr("*", "explode(listed) AS earlier")
        .selectExpr(
            *keys,
            "earlier",
            f"explode(filter(listed, p -> {overlap_condition})) AS later",
        )
    )
    if not hot_keys:
        return pairs
    return pairs.unionByName(
        _find_hot_key_overlaps(hot_keys.only(periods), keys, row_id)
    )


def _find_hot_key_overlaps(
    periods: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Find overlapping periods for hot keys using a binned range join.

    Period starts are numbered in order within each key. The starts inside a period form a
    contiguous range, so each period is joined only to the chunks that its range intersects.
    """
    # Events at the same timestamp are ordered: ends (0), starts (1), start-count snapshots (2).
    events = periods.selectExpr(
        *keys,
        row_id,
        "inline(array(struct(valid_to AS at, 0 AS step), struct(valid_from AS at, 1 AS step),"
        " struct(valid_from AS at, 2 AS step)))",
    )
    counted = with_scans(
        events, keys, ["at", "step", row_id], {"n": sum_before("int(step = 1)")}
    )
    numbered = materialize(
        counted.groupBy(*keys, row_id).agg(
            *exprs(
                "struct(max_by(at, step) AS valid_from, min_by(at, step) AS valid_to) AS period",
                "max(n) FILTER (WHERE step = 1) AS number",
                "max_by(n, step) AS first_inside",
                "min_by(n, step) - 1 AS last_inside",
            )
        )
    )
    chunks = f"sequence(first_inside div {STARTS_PER_CHUNK}, last_inside div {STARTS_PER_CHUNK})"
    earlier = numbered.filter("first_inside <= last_inside").selectExpr(
        *keys,
        "period AS earlier",
        "first_inside",
        "last_inside",
        f"explode({chunks}) AS chunk",
    )
    later = numbered.selectExpr(
        *keys, "period AS later", "number", f"number div {STARTS_PER_CHUNK} AS chunk"
    )
    return (
        earlier.join(later, [*keys, "chunk"])
        .filter("number BETWEEN first_inside AND last_inside")
        .filter("earlier.valid_from < later.valid_to")
        .select(*keys, "earlier", "later")
    )


def periods_overlapping_earlier(
    periods: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Return the periods that `overlapping_periods` reports as `later`, without building pairs."""
    events = periods.selectExpr(
        "*",
        "inline(array(struct(least(valid_from, valid_to) AS at, false AS starts),"
        " struct(valid_from AS at, true AS starts)))",
    )
    open_until = max_before("if(starts, valid_to, NULL)")
    return (
        with_scans(events, keys, ["at", "starts", row_id], {"open_until": open_until})
        .filter("NOT starts AND open_until > valid_from")
        .selectExpr(*periods.columns)
    )


def with_effective_period(
    rows: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    at: str,
    row_id: str,
    period_id: str,
    max_listed: int = MAX_COLLECTED_PERIODS,
) -> DataFrame:
    """Point-in-time join: add a `period` struct with the key's period in effect at `at`, or null.

    A null `valid_to` means open-ended. If periods overlap, the one with the latest start is used,
    with ties broken by the greatest `period_id`. Both ID columns must be unique.
    """
    other_cols = (
        c for c in periods.columns if c not in (*keys, "valid_from", period_id)
    )
    periods = periods.selectExpr(
        *keys, f"{struct(['valid_from', period_id, *other_cols])} AS period"
    )
    hot_keys = HotKeys.of(periods, keys, max_listed)

    periods_by_key = (
        hot_keys.without(periods)
        .groupBy(*keys)
        .agg(*exprs("collect_list(period) AS listed"))
    )
    is_effective = f"p.valid_from <= {at} AND (p.valid_to IS NULL OR p.valid_to > {at})"
    joined = lookup(hot_keys.without(rows), periods_by_key, keys).selectExpr(
        *rows.columns, f"array_max(filter(listed, p -> {is_effective})) AS period"
    )
    if not hot_keys:
        return joined

    queries = hot_keys.only(rows).selectExpr(
        *keys,
        f"{at} AS at",
        "1 AS step",
        f"string({row_id}) AS tie",
        "struct(*) AS asker",
    )
    bounds = (
        hot_keys.only(periods)
        .filter("period.valid_to IS NULL OR period.valid_from < period.valid_to")
        .selectExpr(
            "*",
            "explode(array_compact(array(period.valid_from, period.valid_to))) AS at",
            "0 AS step",
            f"string(period.{period_id}) AS tie",
        )
    )
    return joined.unionByName(_lookup_hot_key_periods(queries, bounds, keys))


def _lookup_hot_key_periods(
    queries: DataFrame, bounds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the effective period for each query row of a hot key.

    Period boundaries split a key's timeline into numbered segments, so a bounded period spans a
    range of segments. It is indexed by the first and last aligned block of each power-of-two size
    that fits in the range, which together cover it. Each segment looks up one block per size.
    """
    scans = {
        "segment": sum_before("1 - step"),
        "best_open": max_before("if(period.valid_to IS NULL, period, NULL)"),
    }
    events = bounds.unionByName(queries, allowMissingColumns=True)
    events = materialize(with_scans(events, keys, ["at", "step", "tie"], scans))
    query_events = events.filter("step = 1").select(
        *keys, "segment", "asker", "best_open"
    )

    blocks = (
        events.filter("period.valid_to IS NOT NULL")
        .groupBy(*keys, "period")
        .agg(*exprs("min(segment) + 1 AS start", "max(segment) + 1 AS stop"))
        .selectExpr("*", "explode(sequence(0, length(bin(stop - start)) - 1)) AS level")
        .selectExpr(
            "*",
            "shiftright(start - 1, level) + 1 AS low",
            "shiftright(stop, level) - 1 AS high",
        )
        .filter("low <= high")
        .selectExpr(*keys, "level", "explode(array(low, high)) AS block", "period")
        .groupBy(*keys, "level", "block")
        .agg(*exprs("max(period) AS period"))
    )
    best_by_segment = (
        query_events.select(*keys, "segment")
        .distinct()
        .selectExpr("*", "explode(sequence(0, length(bin(segment)) - 1)) AS level")
        .selectExpr("*", "shiftright(segment, level) AS block")
        .transform(lookup, blocks, [*keys, "level", "block"], "inner")
        .groupBy(*keys, "segment")
        .agg(*exprs("max(period) AS best_closed"))
    )
    return lookup(query_events, best_by_segment, [*keys, "segment"]).selectExpr(
        "asker.*", "greatest(best_open, best_closed) AS period"
    )

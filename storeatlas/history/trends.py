"""Daily, monthly and quarterly trend metrics for the store network.

All window functions here run on data already aggregated to one row per calendar period.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from storeatlas.functions.numbers import percent
from storeatlas.functions.sql import exprs, literal
from storeatlas.functions.timeline import just_before, utc_date
from storeatlas.stores.staging import STORE_KEY


def _quarter_number(date_expr: str) -> str:
    return f"(year({date_expr}) * 4 + quarter({date_expr}) - 1)"


def count_stores_per_region(
    dimension: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count stores per region for each quarter in the date range."""
    min_quarter = _quarter_number(literal(start_date))
    max_quarter = _quarter_number(literal(end_date))
    quarter_ranges = dimension.selectExpr(
        *STORE_KEY,
        "reg_nom",
        f"greatest({_quarter_number(utc_date('valid_from'))}, {min_quarter}) AS since",
        f"least({_quarter_number(utc_date(just_before('valid_to')))}, {max_quarter}) AS until",
    ).filter("since <= until")
    quarters = (
        "array_distinct(flatten(transform(spans, s -> sequence(s.since, s.until))))"
    )
    return (
        quarter_ranges.groupBy(*STORE_KEY, "reg_nom")
        .agg(*exprs("collect_set(struct(since, until)) AS spans"))
        .selectExpr("reg_nom", f"explode({quarters}) AS number")
        .groupBy("number", "reg_nom")
        .count()
        .selectExpr(
            "make_date(int(number div 4), number % 4 * 3 + 1, 1) AS quarter_start",
            "reg_nom",
            "count AS stores",
        )
    )


def compute_monthly_change_rates(
    dimension: DataFrame, target_pct: float = 5
) -> DataFrame:
    """Compute the percentage of existing stores that get a new version, per source and month."""
    store_window = f"OVER (PARTITION BY {', '.join(STORE_KEY)})"
    cumulative_window = "OVER (PARTITION BY source_system ORDER BY month_start)"
    month_start = f"trunc({utc_date('valid_from')}, 'month') AS month_start"
    return (
        dimension.groupBy(*exprs(*STORE_KEY, month_start))
        .count()
        .selectExpr("*", f"month_start = min(month_start) {store_window} AS is_new")
        .groupBy("source_system", "month_start")
        .agg(
            *exprs(
                "sum(count) AS versions_added",
                "count_if(is_new) AS new_stores",
                "count_if(NOT is_new) AS changed_stores",
            )
        )
        .selectExpr(
            "* EXCEPT (changed_stores)",
            f"sum(new_stores) {cumulative_window} - new_stores AS known_stores",
            "changed_stores",
        )
        .selectExpr("*", f"{percent('changed_stores', 'known_stores')} AS change_pct")
        .selectExpr(
            "*", f"coalesce(change_pct >= {literal(target_pct)}, false) AS over_target"
        )
    )


def compute_daily_drift(
    dimension: DataFrame,
    start_date: date,
    end_date: date,
    max_volume_change_pct: int = 20,
    max_match_drop_pct: int = 10,
) -> DataFrame:
    """Compute each source's volume and reliable-match rate at midnight, with day-over-day alerts.

    Each version contributes +1 on its first day and -1 after its last to a running total, which
    avoids exploding it into one row per day.
    """
    start = literal(start_date)
    end = literal(end_date)
    ceiling_dates = {
        c: f"date_add({utc_date(just_before(c))}, 1)"
        for c in ("valid_from", "valid_to")
    }
    deltas = (
        dimension.selectExpr(
            "source_system",
            "match_fiable",
            f"greatest({ceiling_dates['valid_from']}, {start}) AS since",
            f"least({ceiling_dates['valid_to']}, date_add({end}, 1)) AS until",
        )
        .filter("since < until")
        .selectExpr("*", "stack(2, since, 1L, until, -1L) AS (snapshot_date, step)")
        .selectExpr(
            "source_system",
            "snapshot_date",
            "step",
            "if(match_fiable, step, 0) AS sure",
        )
        .filter(f"snapshot_date <= {end}")
    )
    date_spine = (
        dimension.select("source_system")
        .distinct()
        .selectExpr("*", f"explode(sequence({start}, {end}))", "0L", "0L")
    )
    daily_window = "OVER (PARTITION BY source_system ORDER BY snapshot_date)"
    volume_drifted = (
        f"100 * abs(versions - old_versions) > {max_volume_change_pct} * old_versions"
    )
    # Cross-multiply as decimals to avoid floating-point error and integer overflow.
    match_rate_dropped = (
        "CAST(100 * reliable AS decimal(18, 0)) * old_versions"
        f" < CAST({100 - max_match_drop_pct} * old_reliable AS decimal(18, 0)) * versions"
    )
    return (
        deltas.union(date_spine)
        .groupBy("source_system", "snapshot_date")
        .agg(*exprs("sum(step) AS step", "sum(sure) AS sure"))
        .selectExpr(
            "*",
            f"sum(step) {daily_window} AS versions",
            f"sum(sure) {daily_window} AS reliable",
        )
        .selectExpr(
            "*",
            f"lag(versions) {daily_window} AS old_versions",
            f"lag(reliable) {daily_window} AS old_reliable",
        )
        .selectExpr(
            "source_system",
            "snapshot_date",
            "versions",
            f"{percent('reliable', 'versions')} AS reliable_pct",
            f"coalesce({volume_drifted}, false) AS volume_alert",
            f"coalesce({match_rate_dropped}, false) AS match_alert",
        )
    )

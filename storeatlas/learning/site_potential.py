"""Score communes as candidate sites for a new store by comparing demand with current supply.

No sales or population data is available, so demand is estimated from retailer activity. A
regression over all communes predicts how many stores a commune supports from neighbourhood
features alone: commune density and the counts of open, recently opened and closed stores. The
predicted demand, divided by the existing store count plus one and weighted by the local survival
rate, gives the new store's expected revenue relative to a typical store.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from storeatlas.analysis.market import (
    get_last_known_stores,
    join_communes_within_radius,
)
from storeatlas.functions.geo import POSITION
from storeatlas.functions.sql import exprs, literal_list, literal
from storeatlas.learning.models import feature_vector
from storeatlas.session import materialize
from storeatlas.stores.communes import CENTRE, build_commune_matcher

YEAR = timedelta(days=365)

SUPPLY_COLUMNS = ("open_stores", "opened_last_year", "closed_stores")
FEATURES = (
    "communes_close_by",
    "communes_around",
    *(f"{column}_around" for column in SUPPLY_COLUMNS),
)

# Neighbourhood size as a multiple of the radius. Store counts only come from communes at least two
# radii away, so that their catchment areas share no stores with the commune being scored.
SURROUNDING_RADII = 6

# Smoothing prior: at this store count, the local and national survival rates have equal weight.
PRIOR_STORES = 10


def score_sites(
    dimension_df: DataFrame,
    clean_communes_df: DataFrame,
    as_of: datetime,
    radius_km: float = 5.0,
) -> DataFrame:
    """Return each commune's `demand` in stores, `revenue_index` (100 is typical) and 0-100 score.

    The score is the percentage of communes with a lower index; the top commune scores 100.
    `confidence` increases from 0 to 1 with the number of neighbouring communes in the estimate.
    """
    supply_df = materialize(
        _compute_supply(dimension_df, clean_communes_df, as_of, radius_km)
    )
    demand_df = _with_demand(
        materialize(_with_neighbourhood_features(supply_df, radius_km))
    )

    total_stores = "(open_stores + closed_stores)"
    national_rate_df = supply_df.selectExpr(
        f"coalesce(try_divide(sum(open_stores), sum({total_stores})), 1)"
    )
    survival_rate = (
        f"(open_stores + {PRIOR_STORES} * national) / ({total_stores} + {PRIOR_STORES})"
    )
    metrics_df = materialize(
        demand_df.withColumn("national", national_rate_df.scalar()).selectExpr(
            "code_insee",
            "nom_standard",
            *SUPPLY_COLUMNS,
            "demand",
            f"{survival_rate} AS survival_rate",
            f"100 * demand / (open_stores + 1) * {survival_rate} AS revenue_index",
            "1 - 1 / sqrt(1 + communes_around) AS confidence",
        )
    )
    probabilities = literal_list(n / 100 for n in range(1, 101))
    percentiles_df = metrics_df.selectExpr(
        f"approx_percentile(revenue_index, array({probabilities}))"
    )
    percentile_rank = "size(filter(percentiles, step -> step < revenue_index))"
    return metrics_df.withColumn("percentiles", percentiles_df.scalar()).selectExpr(
        *metrics_df.columns,
        f"if(revenue_index = array_max(percentiles), 100, {percentile_rank}) AS potential_score",
    )


def _compute_supply(
    dimension_df: DataFrame,
    clean_communes_df: DataFrame,
    as_of: datetime,
    radius_km: float,
) -> DataFrame:
    """Return every commune with the store counts within `radius_km` of its centre at `as_of`."""
    is_active = f"(is_open OR last_seen > {literal(as_of)})"
    conditions = (
        is_active,
        f"{is_active} AND first_seen > {literal(as_of - YEAR)}",
        f"NOT {is_active}",
    )
    stores_df = get_last_known_stores(dimension_df).filter(
        f"first_seen <= {literal(as_of)}"
    )
    counts_df = (
        join_communes_within_radius(stores_df, clean_communes_df, radius_km)
        .groupBy("code_insee")
        .agg(
            *exprs(
                *(
                    f"count_if({cond}) AS {name}"
                    for name, cond in zip(SUPPLY_COLUMNS, conditions)
                )
            )
        )
    )
    communes_df = clean_communes_df.select("code_insee", "nom_standard", *CENTRE)
    return communes_df.join(counts_df, "code_insee", "left").fillna(0, SUPPLY_COLUMNS)


def _with_neighbourhood_features(supply_df: DataFrame, radius_km: float) -> DataFrame:
    """Add the `FEATURES` columns, none of which depends on a commune's own stores."""
    matcher = build_commune_matcher(supply_df, *SUPPLY_COLUMNS)
    max_distance_km = SURROUNDING_RADII * radius_km
    centres_df = supply_df.withColumnsRenamed(dict(zip(CENTRE, POSITION)))
    is_disjoint = f"km >= {literal(2 * radius_km)}"
    avg_exprs = (
        f"coalesce(avg(if({is_disjoint}, place.{c}, NULL)), 0) AS {c}_around"
        for c in SUPPLY_COLUMNS
    )
    return (
        matcher.with_places_around(centres_df, "around", max_distance_km)
        .selectExpr(*centres_df.columns, "explode(around) AS place")
        .selectExpr("*", f"{matcher.km} AS km")
        .filter(f"km < {literal(max_distance_km)}")
        .groupBy("code_insee", "nom_standard", *SUPPLY_COLUMNS)
        .agg(
            *exprs(
                f"count_if(NOT {is_disjoint}) AS communes_close_by",
                f"count_if({is_disjoint}) AS communes_around",
                *avg_exprs,
            )
        )
    )


def _with_demand(communes_df: DataFrame) -> DataFrame:
    """Add `demand`. The model is fitted on a log scale so that a few cities do not dominate it."""
    if communes_df.isEmpty():
        return communes_df.selectExpr("*", "0D AS demand")
    training_df = communes_df.selectExpr("*", "log1p(open_stores) AS label").select(
        "*", feature_vector([f"log1p({feature})" for feature in FEATURES])
    )
    model = LinearRegression(
        regParam=0.01 if _has_label_variance(training_df) else 0.0
    ).fit(training_df)
    return model.transform(training_df).selectExpr(
        *communes_df.columns, "round(greatest(expm1(prediction), 0), 6) AS demand"
    )


def _has_label_variance(training_df: DataFrame) -> bool:
    """Return whether the label varies. Spark rejects regularisation when the label is constant."""
    return training_df.selectExpr("min(label) < max(label)").first()[0]

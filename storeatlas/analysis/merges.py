"""Deduplication metrics: volume reduction, merge quality and threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from storeatlas.analysis.positions import with_grand_total
from storeatlas.functions.geo import POSITION, haversine_km
from storeatlas.functions.numbers import millionths, percent, ratio
from storeatlas.functions.sql import exprs, literal_list
from storeatlas.functions.text import similarity
from storeatlas.operators.box_tree import count_in_squares
from storeatlas.operators.skew import first_per_key, lookup
from storeatlas.stores.duplicates import (
    ProfileLinks,
    prepare_for_matching,
    with_both_stores,
)
from storeatlas.stores.staging import filter_by_source
from storeatlas.stores.validation import CORRECTED_POSITION

VOLUME_METRICS = (
    "count(*) AS total_stores",
    "count_if(is_merged_record) AS golden_records",
    "count_if(NOT is_merged_record) AS unique_stores",
)

# Merge distance bands: (exclusive lower bound in km, inclusive upper bound, percentage column).
DISTANCE_BANDS = {
    "0_100m": (-1, 0.1, "pct_very_close"),
    "100_300m": (0.1, 0.3, "pct_close"),
    "300_500m": (0.3, 0.5, "pct_far"),
}

# Pairs at or below this similarity are borderline matches.
BORDERLINE_SIMILARITY = 0.9


def _rounded_aggregate(agg_func: str, column: str) -> str:
    """Aggregate to three places, using decimals so that row order cannot affect rounding."""
    return f"double(round({agg_func}(CAST({column} AS decimal(22, 16))), 3))"


def _with_baseline(summary: DataFrame, feeds: DataFrame) -> DataFrame:
    baseline = feeds.selectExpr("count(*)").scalar()
    return summary.withColumn("baseline", baseline).selectExpr(
        "*", "baseline - total_stores AS stores_removed"
    )


def summarize_reduction(deduplicated: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return a one-row summary of the row count reduction relative to the raw feeds."""
    return _with_baseline(deduplicated.selectExpr(*VOLUME_METRICS), feeds).selectExpr(
        "* EXCEPT (baseline, stores_removed)",
        f"{percent('golden_records', 'total_stores', decimals=2)} AS pct_duplicates",
        "stores_removed",
        f"{percent('stores_removed', 'baseline', decimals=2)} AS pct_reduction",
    )


def summarize_deduplication(deduplicated: DataFrame, feeds: DataFrame) -> DataFrame:
    """Summarize volume and merge quality in one row. Merges at exactly 100 m count in two bands."""
    summary = deduplicated.selectExpr(
        *VOLUME_METRICS,
        f"{_rounded_aggregate('avg', 'merge_name_similarity')} AS avg_name_sim",
        f"{_rounded_aggregate('avg', 'merge_distance_km')} AS avg_distance_km",
        f"{_rounded_aggregate('max', 'merge_distance_km')} AS max_distance_km",
        "count_if(merge_distance_km <= 0.1D) AS dup_0_100m",
        "count_if(merge_distance_km >= 0.1D AND merge_distance_km <= 0.3D) AS dup_100_300m",
        "count_if(merge_distance_km > 0.3D) AS dup_300_500m",
    )
    volume_cols = summary.columns[: len(VOLUME_METRICS)]
    quality_cols = summary.columns[len(VOLUME_METRICS) :]
    return _with_baseline(summary, feeds).selectExpr(
        *volume_cols, "stores_removed", *quality_cols
    )


def summarize_merge_quality(golden_records: DataFrame) -> DataFrame:
    """Return a one-row summary of name similarity and merge distance for golden records."""
    band_counts = {
        band: f"count_if(merge_distance_km > {low}D AND merge_distance_km <= {high}D)"
        for band, (low, high, _) in DISTANCE_BANDS.items()
    }
    return golden_records.selectExpr(
        "count(*) AS total_duplicates",
        *(
            f"{_rounded_aggregate(agg_func, f'merge_{metric}')} AS {agg_func}_{metric}"
            for metric in ("name_similarity", "distance_km")
            for agg_func in ("avg", "min", "max")
        ),
        *(f"{count} AS duplicates_{band}" for band, count in band_counts.items()),
        *(
            f"{percent(band_counts[band], 'count(*)', decimals=2)} AS {pct_col}"
            for band, (_, _, pct_col) in DISTANCE_BANDS.items()
        ),
    )


def compute_similarity_histogram(duplicates: ProfileLinks) -> DataFrame:
    """Return a histogram of duplicate pairs by name similarity, in 1% bins."""
    histogram = (
        duplicates.links.selectExpr("*", "th.copies * gi.copies AS n")
        .groupBy(
            *exprs(f"int({millionths('name_similarity')} div 10000) AS similarity_pct")
        )
        .agg(
            *exprs(
                "sum(n) AS pairs",
                f"sum(if(name_similarity <= {BORDERLINE_SIMILARITY}D, n, 0)) AS borderline_pairs",
                "sum(n * distance_km) / sum(n) AS avg_distance_km",
            )
        )
    )
    return with_grand_total(histogram, "pairs").selectExpr(
        "similarity_pct",
        "pairs",
        "borderline_pairs",
        f"{percent('pairs', 'total')} AS pct_of_pairs",
        "avg_distance_km",
    )


def evaluate_thresholds(
    validated: DataFrame,
    reviews: DataFrame,
    similarity_pcts: Sequence[int] = (70, 75, 80, 85, 90, 95),
    distances_m: Sequence[int] = (100, 300, 500, 1000),
) -> DataFrame:
    """Compute precision and recall on a threshold grid against each pair's latest manual label."""
    latest_reviews = first_per_key(
        reviews.filter("same_store IS NOT NULL"),
        ["th_id", "gi_id"],
        ["-unix_micros(reviewed_at)", "~review_id"],
    )
    scored_pairs = with_both_stores(
        latest_reviews, prepare_for_matching(validated)
    ).selectExpr(
        "same_store",
        f"{similarity('th.name', 'gi.name')} AS alike",
        f"{haversine_km(POSITION.of('th'), POSITION.of('gi'))} AS km",
    )
    # An all-null row affects no counts, but yields the full grid even with no labelled pairs.
    placeholder_row = reviews.sparkSession.sql("SELECT NULL, NULL, NULL")
    match_condition = (
        "alike >= min_similarity_pct / 100 AND km <= max_distance_m / 1000"
    )
    return (
        scored_pairs.union(placeholder_row)
        .selectExpr(
            "*",
            f"explode(array({literal_list(similarity_pcts)})) AS min_similarity_pct",
            f"explode(array({literal_list(distances_m)})) AS max_distance_m",
        )
        .selectExpr("*", f"coalesce({match_condition}, false) AS predicted")
        .groupBy("min_similarity_pct", "max_distance_m")
        .agg(
            *exprs(
                "count_if(predicted AND same_store) AS true_positives",
                "count_if(predicted AND NOT same_store) AS false_positives",
                "count_if(NOT predicted AND same_store) AS false_negatives",
                "count_if(NOT predicted AND NOT same_store) AS true_negatives",
            )
        )
        .selectExpr(
            "*",
            f"{ratio('true_positives', 'true_positives + false_positives')} AS pair_precision",
            f"{ratio('true_positives', 'true_positives + false_negatives')} AS pair_recall",
        )
    )


def count_candidates(validated: DataFrame, half_side: float = 0.01) -> DataFrame:
    """For each TH store, count the GI stores in its commune, its bounding box, or either.

    Uses inclusion-exclusion (commune + box - both) to avoid materializing the candidate pairs.
    """
    stores = prepare_for_matching(
        validated, CORRECTED_POSITION, "code_insee_from_name AS commune"
    )
    th = filter_by_source(stores, "TH")
    gi = filter_by_source(stores, "GI")
    location_cols = [*POSITION, "commune"]
    scopes = "explode(array('any', concat('in ', commune))) AS scope"
    weight = "count(*) AS weight"
    box_counts = (
        count_in_squares(
            th.selectExpr(*location_cols).distinct().selectExpr("*", scopes),
            gi.selectExpr(*POSITION, scopes)
            .groupBy("scope", *POSITION)
            .agg(*exprs(weight)),
            half_side,
        )
        .groupBy(*location_cols)
        .agg(
            *exprs(
                "sum(if(scope = 'any', inside, 0)) AS in_box",
                "sum(if(scope = 'any', 0, inside)) AS in_both",
            )
        )
    )
    commune_counts = gi.groupBy("commune").agg(*exprs("count(*) AS in_commune"))
    return lookup(
        th, lookup(box_counts, commune_counts, ["commune"]), location_cols
    ).selectExpr(
        "magasin_id AS th_id",
        "coalesce(in_commune, 0) AS same_commune",
        "in_box",
        "coalesce(in_commune, 0) + in_box - in_both AS candidates",
    )

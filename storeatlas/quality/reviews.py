"""Build the manual review queue and evaluate matching accuracy against completed reviews."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from storeatlas.functions.numbers import percent
from storeatlas.functions.sql import exprs, literal
from storeatlas.operators.skew import first_per_key
from storeatlas.stores.staging import STORE_KEY

# Pairs with a name similarity at or below this threshold need manual review.
REVIEW_SIMILARITY_THRESHOLD = 0.9

CASE_KEY = ("case_type", *STORE_KEY, "proposal")


def find_review_cases(
    pairs: DataFrame, validated: DataFrame, enriched_records: DataFrame
) -> DataFrame:
    """Find low-similarity pairs, uncorrected minor GPS errors and distant commune matches."""
    case_dfs = (
        pairs.filter(
            f"name_similarity <= {literal(REVIEW_SIMILARITY_THRESHOLD)}"
        ).selectExpr("'pair'", "'TH'", "th_id", "string(gi_id)", "distance_km"),
        validated.filter("niveau_anomalie_gps = 'MINEURE'").selectExpr(
            "'position'", *STORE_KEY, "code_insee_from_name", "distance_gps_vs_commune"
        ),
        enriched_records.filter("coords_correction_requise").selectExpr(
            "'commune'", "feed", "feed_id", "matched_code_insee", "distance_km"
        ),
    )
    all_cases = reduce(DataFrame.union, case_dfs).toDF(*CASE_KEY, "distance_km")
    return all_cases.groupBy(*CASE_KEY).agg(*exprs("max(distance_km) AS distance_km"))


def filter_open_cases(
    cases: DataFrame, pair_reviews: DataFrame, commune_reviews: DataFrame
) -> DataFrame:
    """Return the cases without a review verdict, with their `undecided_reviews` count."""
    join_keys = ["is_pair", *STORE_KEY, "proposal"]
    commune_verdicts = commune_reviews.selectExpr(
        "false", "source_system", "id", "code_insee", "is_correct"
    )
    review_counts = (
        pair_reviews.selectExpr("true", "'TH'", "th_id", "string(gi_id)", "same_store")
        .union(commune_verdicts)
        .toDF(*join_keys, "verdict")
        .groupBy(*join_keys)
        .agg(*exprs("count(*) AS reviews", "count(verdict) AS verdicts"))
    )
    return (
        cases.selectExpr("*", "case_type = 'pair' AS is_pair")
        .join(review_counts, join_keys, "left")
        .filter("coalesce(verdicts, 0) = 0")
        .selectExpr(*cases.columns, "coalesce(reviews, 0) AS undecided_reviews")
    )


def ground_truth_communes(commune_reviews: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each reviewed store's latest confirmed, unretracted commune as `true_code`."""
    return (
        commune_reviews.filter("is_correct IS NOT NULL")
        .groupBy(*exprs("source_system", "id AS magasin_id", "code_insee"))
        .agg(*exprs("max(struct(reviewed_at, review_id, is_correct)) AS latest"))
        .filter("latest.is_correct")
        .groupBy(*STORE_KEY)
        .agg(*exprs("max_by(code_insee, latest) AS true_code"))
        .join(stores, list(STORE_KEY), "left_semi")
    )


def full_name_predictions(enriched_records: DataFrame) -> DataFrame:
    """Select each feed record's highest-scoring commune across the stores derived from it."""
    key_columns = ["feed", "feed_id"]
    best_matches = first_per_key(
        enriched_records, key_columns, ["-similarity_score", "matched_code_insee"]
    )
    return best_matches.select(*key_columns, "matched_code_insee")


def accuracy(
    ground_truth: DataFrame, predictions: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute coverage and precision per method. Predictions are (source, id, code) rows."""
    method_counts = (
        ground_truth.join(
            codes.toDF(*STORE_KEY, "code"), list(STORE_KEY), "left"
        ).selectExpr(
            f"{literal(method)} AS method",
            "count(*) AS reviewed",
            "count(code) AS answered",
            "count_if(code = true_code) AS correct",
        )
        for method, codes in predictions.items()
    )
    return reduce(DataFrame.union, method_counts).selectExpr(
        "*",
        f"{percent('answered', 'reviewed')} AS coverage_pct",
        f"{percent('correct', 'answered')} AS precision_pct",
    )

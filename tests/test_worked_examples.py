"""Business rule tests on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal

from storeatlas.history import upkeep
from storeatlas.quality import reviews
from storeatlas.queries import dimension, duplicates, quality
from storeatlas.sources.schemas import DIMENSION_SCHEMA, INPUT_SCHEMAS
from tests.support import assert_same_rows, create_df, parse_utc, version, write_inputs

BELMIRE = ("01001", "Belmire", "01000", "01", "Dép", "1", "Région", 47.0, 2.0)


def make_gi_store(store_id: int, name: str, latitude: float, longitude: float) -> tuple:
    return store_id, name, Decimal(str(latitude)), Decimal(str(longitude)), None


def test_survivorship_rule_precedence(spark, tmp_path):
    # Points lie near the mainland bounding box's northern edge (51.5 N) and a round longitude (3 E).
    precise = (51.499, 3.001)
    other_precise = (51.498, 3.002)
    rounded = (51.499, 3.0)
    out_of_bounds = (51.501, 3.001)
    cases = [
        (precise, other_precise, precise, "TH"),
        (rounded, other_precise, other_precise, "GI"),
        (rounded, (51.498, 3.0), rounded, "TH"),
        (out_of_bounds, rounded, rounded, "TH"),
        (out_of_bounds, (51.502, 3.001), (51.502, 3.001), "TH"),
    ]
    th_names = [f"{letter * 6} BORDURE" for letter in "ABCDE"]
    gi_names = [f"X{th_names[0]}", *th_names[1:]]
    tables = {
        "th_magasins": [
            (n, th_names[n], *case[0], None) for n, case in enumerate(cases)
        ],
        "gi_magasins": [
            make_gi_store(n, gi_names[n], *case[1]) for n, case in enumerate(cases)
        ],
        "communes": [
            ("59001", "Bordure", "59000", "59", "Dép", "1", "Région", 51.49, 3.0)
        ],
    }
    result_df = duplicates.golden_pair_survivorship(
        spark, write_inputs(tmp_path, tables)
    )
    assert_same_rows(
        result_df.select(
            "golden_nom", "golden_latitude", "golden_longitude", "golden_source"
        ),
        [(gi_names[n], *case[2], case[3]) for n, case in enumerate(cases)],
    )


def test_overlap_check_is_symmetric_and_ignores_adjacent_or_same_start_versions(
    spark, tmp_path
):
    versions = [
        version("a", "touching", "2024-01-01", "2024-02-01"),
        version("b", "touching", "2024-02-01"),
        version("c", "together", "2024-01-01", "2024-03-01"),
        version("d", "together", "2024-01-01"),
        version("e", "inside", "2024-01-01"),
        version("f", "inside", "2024-02-01", "2024-03-01"),
        version("g", "inside", "2024-02-15", source_system="GI"),
    ]
    input_dir = write_inputs(tmp_path, {"dim_magasin": versions})
    result_df = quality.check_overlapping_versions(spark, input_dir)
    outer = (parse_utc("2024-01-01"), parse_utc("9999-12-31"))
    inner = (parse_utc("2024-02-01"), parse_utc("2024-03-01"))
    assert_same_rows(
        result_df, [("inside", "TH", *outer, *inner), ("inside", "TH", *inner, *outer)]
    )


def test_monitoring_reports(spark, tmp_path):
    versions = [
        version("a", "1", "2025-11-09 06:59"),
        version("b", "2", nom_magasin=None, coords_dans_plage_france=False),
        version("c", "3", coords_dans_plage_france=None),
        version("d", "1", "2025-11-08 05:00", source_system="GI"),
        version("closed", "4", "2025-11-10 05:00", "2025-11-10 05:30"),
    ]
    input_dir = write_inputs(tmp_path, {"dim_magasin": versions})
    metric_cols = (
        "total_records",
        "distinct_magasins",
        "null_nom_magasin",
        "coords_valid_pct",
    )
    assert_same_rows(
        quality.quality_report(spark, input_dir).select("source_system", *metric_cols),
        [
            (None, 4, 3, 1, 50.0),
            ("TH", 3, None, None, 33.33),
            ("GI", 1, None, None, 100.0),
        ],
    )
    # Age counts hour boundaries crossed, so 06:59 to 06:00 the next day is 24 hours.
    assert_same_rows(
        quality.freshness_report(spark, input_dir).select(
            "source_system", "age_hours", "sla_met"
        ),
        [(None, 24, False), ("TH", 24, None), ("GI", 49, None)],
    )
    anomalies_df = quality.anomaly_report(spark, input_dir)
    assert_same_rows(
        anomalies_df.select("anomaly_type", "source_system", "coords_invalid_pct"),
        [("quality", "TH", 33.33)],
    )


def test_consolidation_merges_redundant_versions_and_is_idempotent(spark):
    versions = [
        version("first", "1", "2024-01-01", "2024-03-01"),
        version("unchanged", "1", "2024-02-01", is_current=False),
        version("unchanged too", "1", "2024-04-01", "2024-05-01"),
        version("after a gap", "1", "2024-06-01"),
        version("empty", "1", "2024-06-15", "2024-06-15", nom_magasin="BO"),
        version("renamed", "1", "2024-07-01", nom_magasin=None),
        version("the doubled one", "1", "2024-07-01", "2024-08-01"),
    ]
    consolidated_df = upkeep.consolidate_history(
        create_df(spark, versions, DIMENSION_SCHEMA)
    )
    assert_same_rows(
        consolidated_df.select("magasin_key", "valid_to", "is_current"),
        [
            ("first", parse_utc("2024-05-01"), False),
            ("after a gap", parse_utc("2024-07-01"), False),
            ("renamed", None, True),
        ],
    )
    assert_same_rows(upkeep.consolidate_history(consolidated_df), consolidated_df)


def test_links_store_successors(spark, tmp_path):
    tables = {
        "th_magasins": [
            (1, "ZORVA BELMIRE", 47.001, 2.001, None),
            (2, "BO BELMIRE", 47.0, 2.0, None),
        ],
        "gi_magasins": [make_gi_store(70, "ZORVA BELMIRE", 47.001, 2.001)],
        "communes": [BELMIRE],
        "dim_magasin": [
            version("merged since", "70", source_system="GI", nom_magasin=None),
            version("renumbered", "9", nom_magasin="BOB BELMIRE"),
            version("closed", "01", nom_magasin="KIPLO"),
        ],
    }
    result_df = dimension.link_store_successors(spark, write_inputs(tmp_path, tables))
    assert_same_rows(
        result_df.selectExpr(
            "magasin_key", "link", "length(successor_id)", "name_similarity"
        ),
        [
            ("merged since", "same_record", 32, None),
            ("renumbered", "lookalike", 1, 0.909091),
            ("closed", "none", None, None),
        ],
    )


def test_ground_truth_excludes_retracted_confirmations(spark):
    verdicts = [("A", True), ("B", True), ("C", True), ("C", False), ("B", None)]
    rows = [
        (n, "TH", 1, *verdict, parse_utc("2025-07-01"))
        for n, verdict in enumerate(verdicts)
    ]
    stores_df = create_df(spark, [("TH", 1)], "source_system string, magasin_id bigint")
    ground_truth_df = reviews.ground_truth_communes(
        create_df(spark, rows, INPUT_SCHEMAS["commune_reviews"]), stores_df
    )
    assert_same_rows(ground_truth_df, [("TH", 1, "B")])

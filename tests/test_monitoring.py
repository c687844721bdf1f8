"""Check the stored dimension's reports, views and lineage against SQL results before and after a load."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from storeatlas.plans import maintenance
from storeatlas.queries import dimension, monitoring
from storeatlas.queries.catalog import QUERIES
from storeatlas.sources.schemas import INPUT_SCHEMAS
from storeatlas.sources.tables import Table
from storeatlas.sources.warehouse import Warehouse
from tests.support import SqlModel, assert_same_rows, to_sorted_tuples

FINDINGS = {
    "check_stores_in_dimension": None,
    "find_vanished_stores": None,
    "dimension_change_set": None,
    "check_one_current_version": None,
    "check_overlapping_versions": None,
    "commune_edition_impact": None,
    "classify_store_changes": lambda row: row["change_type"] != "NO_CHANGE",
    "check_postal_code_against_gps": lambda row: row["status"] != "ok",
    "commune_store_coverage": lambda row: row["is_unserved"],
}
REPORTS = {
    "observability__data_quality": "quality_report",
    "observability__freshness": "freshness_report",
    "observability__anomalies": "anomaly_report",
}


def build_model_with_overrides(
    target_dir: Path, source_dir: str, **overrides
) -> SqlModel:
    for name in INPUT_SCHEMAS:
        table = (
            overrides[name]
            if name in overrides
            else pq.read_table(f"{source_dir}/{name}.parquet")
        )
        pq.write_table(table, target_dir / f"{name}.parquet")
    return SqlModel(str(target_dir))


@pytest.fixture(scope="module")
def moments(odd_dir, tmp_path_factory) -> dict[str, SqlModel]:
    before = SqlModel(odd_dir)
    after_dir = tmp_path_factory.mktemp("after")
    after = build_model_with_overrides(
        after_dir, odd_dir, dim_magasin=before.result("update_dimension_daily")
    )
    return {"before": before, "after": after}


@pytest.fixture(scope="module")
def published(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("output"))
    return output_dir, monitoring.publish_monitoring_views(spark, odd_dir, output_dir)


def test_views_match_reports_before_and_after_daily_run(moments, published):
    expected = [
        (snapshot, view, row["source_system"], prefix + column, float(value))
        for snapshot, model in moments.items()
        for view, report in REPORTS.items()
        for row in model.rows(report)
        for prefix in [f"{row['anomaly_type']}." if "anomaly_type" in row else ""]
        for column, value in row.items()
        if isinstance(value, int | float)
    ]
    assert_same_rows(published[1], expected)


def test_audit_counts_findings_before_and_after_daily_run(
    spark, odd_dir, moments, published
):
    expected = [
        (
            report,
            *(
                len(list(filter(predicate, model.rows(report))))
                for model in moments.values()
            ),
        )
        for report, predicate in FINDINGS.items()
    ]
    assert_same_rows(monitoring.audit_daily_run(spark, odd_dir, published[0]), expected)
    assert expected[0][1] > 0 == expected[0][2]


@pytest.mark.parametrize(
    "name",
    [
        "check_stores_in_dimension",
        "check_postal_code_against_gps",
        "commune_store_coverage",
    ],
)
def test_reports_read_the_stored_dimension(spark, odd_dir, moments, published, name):
    result_df = QUERIES[name](spark, odd_dir, output_dir=published[0])
    assert_same_rows(result_df, moments["after"].result(name))


def test_versions_retain_original_lineage_after_retry(
    spark, sample_dir, tmp_path_factory, monkeypatch
):
    current_model = SqlModel(sample_dir)
    output_dir = str(tmp_path_factory.mktemp("output"))
    past_feeds = {
        f"{source.lower()}_magasins": current_model.select(
            "SELECT DISTINCT ON (id) id, name, latitude, longitude, source_loaded_at"
            f" FROM feed_updates WHERE source_system = '{source}'"
            f" AND source_loaded_at < '{dimension.FIRST_RUN_TIME}'"
            " ORDER BY changed_at DESC, update_id DESC"
        )
        for source in ("TH", "GI")
    }
    first_run_model = build_model_with_overrides(
        tmp_path_factory.mktemp("past"), sample_dir, **past_feeds
    )
    initial_load = first_run_model.result("build_dimension_full_refresh")
    second_run_model = build_model_with_overrides(
        tmp_path_factory.mktemp("second"), sample_dir, dim_magasin=initial_load
    )
    loaded_keys = set(
        to_sorted_tuples(initial_load.select(["magasin_id", "source_system"]))
    )
    classified_rows = to_sorted_tuples(
        second_run_model.result("classify_store_changes")
    )
    changed_keys = {row[:2] for row in classified_rows if row[2] != "NO_CHANGE"}
    expected = [
        (*row[:3], dimension.FIRST_RUN_TIME, row[:2] not in changed_keys, *row[4:])
        for row in to_sorted_tuples(first_run_model.result("trace_store_lineage"))
        if row[:2] in loaded_keys
    ] + [
        (*row[:3], dimension.RUN_TIME, True, *row[4:])
        for row in to_sorted_tuples(second_run_model.result("trace_store_lineage"))
        if row[:2] in changed_keys
    ]

    def fail_second_dimension_commit(table, commit, original_publish=Table._publish):
        if (table.spec.name, commit.number) == ("dimension", 2):
            raise InterruptedError("stopped between the origins and their versions")
        original_publish(table, commit)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", fail_second_dimension_commit)
        dimension.record_version_lineage(spark, sample_dir, output_dir)
    lineage_df = dimension.record_version_lineage(spark, sample_dir, output_dir)
    assert_same_rows(lineage_df.drop("magasin_key"), expected)
    key = lineage_df.filter("NOT is_current").first().magasin_key
    version_lineage_df = maintenance.read_lineage(Warehouse(spark, output_dir), key)
    assert_same_rows(
        version_lineage_df, lineage_df.filter(lineage_df.magasin_key == key)
    )


def test_consolidating_twice_audits_each_change_once(spark, odd_dir, tmp_path, moments):
    for _ in range(2):
        consolidated_df = dimension.consolidate_store_history(
            spark, odd_dir, str(tmp_path)
        )
    changed_rows = set(
        to_sorted_tuples(moments["before"].select("FROM dim_magasin"))
    ) - set(to_sorted_tuples(consolidated_df))
    assert_same_rows(
        Warehouse(spark, str(tmp_path))["consolidation_audit"].read(), changed_rows
    )


def test_commune_reenrichment_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df = dimension.reenrich_current_versions(spark, odd_dir, str(tmp_path))
    second_run_df = dimension.reenrich_current_versions(spark, odd_dir, str(tmp_path))
    assert second_run_df.filter("outcome = 'updated'").isEmpty()
    assert_same_rows(
        Warehouse(spark, str(tmp_path))["dimension"].read(),
        first_run_df.drop("outcome"),
    )

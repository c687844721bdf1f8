"""Query plans are scalable, and results do not depend on session settings."""

from __future__ import annotations

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from storeatlas.operators.skew import HotKeys, collect_if_small, lookup
from storeatlas.queries.catalog import QUERIES
from storeatlas.session import materialize, get_checkpoint_dir
from storeatlas.sources.tables import Table
from tests.support import SqlModel, assert_same_rows

UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@pytest.fixture(scope="module")
def model(odd_dir) -> SqlModel:
    return SqlModel(odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "update_dimension_daily",
        "count_duplicate_candidates",
        "match_commune_in_box",
        "nearest_competitor",
        "check_overlapping_versions",
        "updates_with_version_in_force",
        "anomaly_report",
        "link_store_successors",
    ],
)
def test_queries_use_equi_joins_when_auto_broadcast_is_disabled(
    spark, odd_dir, model, monkeypatch, capsys, name
):
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = Table._write
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    monkeypatch.setattr(
        Table, "_write", lambda table, df: df.explain() or write(table, df)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = QUERIES[name](spark, odd_dir)
        result_df.explain()
        assert_same_rows(result_df, model.result(name))
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, capsys.readouterr().out)


@pytest.mark.parametrize(
    "name",
    [
        "freshness_report",
        "monthly_change_rate",
        "stores_per_region_by_quarter",
        "volume_and_match_drift",
        "backfill_store_history",
        "archive_old_versions",
        "stream_hourly_quality_alerts",
        "dimension_change_set",
    ],
)
def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, odd_dir, model, name
):
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ansi.enabled": "false",
    }
    with configured(spark, settings):
        assert_same_rows(QUERIES[name](spark, odd_dir), model.result(name))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, capsys):
    QUERIES["check_one_current_version"](spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(is_current,true)" in plan
    assert "struct<magasin_id:string,source_system:string,is_current:boolean>" in plan


def test_lookup_against_own_aggregate_uses_skew_join(spark, capsys):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with configured(spark, settings):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_large_hot_key_set_is_not_broadcast(spark):
    keys_df = spark.range(0, 300_000, 2)
    assert collect_if_small(keys_df) is None
    hot_keys = HotKeys(keys_df)
    assert hot_keys.only(spark.range(9)).count() == 5
    assert hot_keys.without(spark.range(9)).count() == 4


@pytest.mark.parametrize("count", [0, 3, 40])
def test_large_rows_are_collected_only_within_total_size_limit(spark, count):
    collected = collect_if_small(
        spark.range(count).selectExpr("id", "repeat('x', id * 50000) AS text")
    )
    expected = [{"id": n, "text": "x" * n * 50_000} for n in range(count)]
    assert (
        collected is None
        if count == 40
        else collected.sort_by("id").to_pylist() == expected
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path_factory):
    checkpoints_before = set(tmp_path_factory.getbasetemp().glob("shared*/*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(tmp_path_factory.getbasetemp().glob("shared*/*/rdd-*")) - checkpoints_before
    )
    assert materialized_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

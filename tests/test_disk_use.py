"""Test that jobs avoid unnecessary shuffles and disk writes. Data is synthetic."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from storeatlas.functions.geo import Position
from storeatlas.history import versioning
from storeatlas.operators.places import PlaceMatcher
from storeatlas.operators.skew import repartition_by_range
from storeatlas.queries.catalog import QUERIES
from storeatlas.session import task_count
from storeatlas.sources.schemas import DIMENSION_SCHEMA
from storeatlas.sources.tables import Table
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores.duplicates import ProfileLinks, expand_profile_links
from tests.support import (
    assert_same_rows,
    create_df,
    shuffled_rows,
    parse_utc,
    version,
    write_inputs,
)
from tests.test_plans import configured

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def spy_on_method(monkeypatch, target_class, method_name: str) -> list:
    """Patch a method and return a list that records each instance it is called on."""
    instances = []
    original = getattr(target_class, method_name)
    monkeypatch.setattr(
        target_class,
        method_name,
        lambda self, *args, **kwargs: instances.append(self)
        or original(self, *args, **kwargs),
    )
    return instances


def test_matching_by_name_shuffles_each_row_once(spark):
    towns = [(1, "Belmire", 47.0, 2.0), (2, "Dorquay", 44.0, 1.0)]
    towns_df = create_df(spark, towns, "code int, label string, lat double, lon double")
    text_exprs = "id div 8 || ' BELMIRE', id div 8 || ' DORQUAY', 'dorquay', NULL"
    df = spark.range(400).selectExpr(
        "id",
        f"get(array({text_exprs}), int(id % 4)) AS text",
        "47D AS latitude",
        "2D AS longitude",
    )
    matcher = PlaceMatcher(towns_df, "label", Position("lat", "lon"))
    matched_df = matcher.with_best_by_name(df, "best", "text", 0.5).select(
        "id", "best.place.code"
    )
    assert shuffled_rows(matched_df) == 400
    assert_same_rows(matched_df, [(n, (1, 2, 2, None)[n % 4]) for n in range(400)])


def test_repartition_splits_hot_key_and_colocates_other_keys(spark):
    skewed_df = spark.range(8000).selectExpr("id", "if(id < 4000, -1, id % 500) AS key")
    assignments = (
        repartition_by_range(skewed_df, "key")
        .selectExpr("key", "spark_partition_id() AS task")
        .toPandas()
    )
    assert assignments.task.value_counts().max() < 2 * 8000 / task_count(spark)
    assert len(assignments.drop_duplicates()) < 501 + task_count(spark)


def test_linking_successors_does_not_checkpoint_commune_columns(
    spark, odd_dir, monkeypatch
):
    checkpointed_dfs = spy_on_method(monkeypatch, type(spark.range(0)), "checkpoint")
    QUERIES["link_store_successors"](spark, odd_dir)
    columns = {column for df in checkpointed_dfs for column in df.columns}
    assert "nom_magasin" in columns and not columns & {"commune_nom", "ville_extraite"}


def test_dimension_files_are_sorted_without_shuffle(spark, tmp_path, monkeypatch):
    end_dates = [None, "2025-01-01"] * 30
    versions = [
        version(f"k{n}", str(n * 7 % 60), end=end) for n, end in enumerate(end_dates)
    ]
    sort_inputs = spy_on_method(
        monkeypatch, type(spark.range(0)), "sortWithinPartitions"
    )
    stored_df = Warehouse(spark, str(tmp_path))["dimension"].replace(
        create_df(spark, versions, DIMENSION_SCHEMA)
    )
    assert list(map(shuffled_rows, sort_inputs)) == [0]
    assert_same_rows(stored_df, versions)
    files = map(pq.ParquetFile, tmp_path.rglob("*.parquet"))
    ids_per_file = [file.read()["magasin_id"].to_pylist() for file in files]
    assert ids_per_file and all(ids == sorted(ids) for ids in ids_per_file)


@pytest.mark.parametrize("reopened", [0, 2])
def test_merge_does_not_shuffle_closed_versions(spark, reopened):
    closed = [version(f"k{n}", str(n), end="2025-01-01") for n in range(200)]
    unchanged = [version("same", "a"), version("unflagged", "b", is_current=None)]
    changes = [version("old", "c", end="2025-02-01"), version("new", "c", "2025-02-01")]
    changes += [version(f"k{n}", str(n)) for n in range(reopened)]
    dimension_df = create_df(
        spark, [*closed, *unchanged, version("old", "c")], DIMENSION_SCHEMA
    )
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        merged_df = versioning.merge(
            dimension_df, create_df(spark, changes, DIMENSION_SCHEMA)
        )
        assert 0 < shuffled_rows(merged_df) < 10
    assert_same_rows(merged_df, [*closed[reopened:], *unchanged, *changes])


def test_store_sightings_are_written_exactly_once_across_restart(
    spark, tmp_path, monkeypatch
):
    timestamp = parse_utc("2025-10-01")
    output_dir = str(tmp_path / "out")
    store = ("ZORVA BELMIRE", 47.0, 2.0, timestamp, timestamp)
    tables = {"feed_updates": [(1, "TH", 10, *store), (2, "GI", 20, *store)]}
    input_dir = write_inputs(tmp_path / "in", tables)
    checkpointed_dfs = spy_on_method(monkeypatch, type(spark.range(0)), "checkpoint")
    with (
        patch.object(Table, "replace", side_effect=OSError("disk lost")),
        pytest.raises(StreamingQueryException, match="disk lost"),
    ):
        QUERIES["stream_cross_feed_matches"](spark, input_dir, output_dir)
    assert_same_rows(
        QUERIES["stream_cross_feed_matches"](spark, input_dir, output_dir),
        [(10, 20, timestamp)],
    )
    assert Warehouse(spark, output_dir)["store_sightings"].read().count() == 2
    assert not any("name" in df.columns for df in checkpointed_dfs)


def test_expanding_profile_links_shuffles_each_store_once(spark):
    members_df = spark.range(400).selectExpr(
        "if(id < 300, 'TH', 'GI') AS source_system",
        "id AS magasin_id",
        "'p' || id AS profile",
    )
    pair_schema = "th struct<profile string>, gi struct<profile string>"
    link = ({"profile": "p1"}, {"profile": "p301"}, 0.9, 0.1)
    links_df = create_df(
        spark, [link], f"{pair_schema}, name_similarity double, distance_km double"
    )
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        pairs_df = expand_profile_links(ProfileLinks(members_df, links_df))
        assert 400 <= shuffled_rows(pairs_df) < 410
    assert_same_rows(pairs_df, [(1, 301, 0.9, 0.1)])


def test_md5_keys_compress_to_under_20_bytes_per_row(spark, tmp_path):
    versions_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "md5(string(id)) AS magasin_key",
        "'1' AS magasin_id",
        "'TH' AS source_system",
        "true AS is_current",
    )
    assert_same_rows(
        Warehouse(spark, str(tmp_path))["dimension"].replace(versions_df), versions_df
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 20 * 20_000
    )

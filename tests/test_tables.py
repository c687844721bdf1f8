"""Table writes are atomic and leave the table consistent, even when they fail."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import SparkRuntimeException

from storeatlas.sources.files import Location
from storeatlas.sources.tables import Table, TableSpec
from tests.support import assert_same_rows, create_df

SCHEMA = "side string, id int, value string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    spec = TableSpec(
        "things", "Some things.", key=["id"], partition_by=["side"], cluster_by=["id"]
    )
    return Table(
        spark, str(tmp_path), spec, {"value": "What it is.", "side": "Where it is."}
    )


def test_rows_and_metadata_round_trip(spark, table):
    rows = [("01", 1, "a"), ("b", 2, None)]
    table.replace(create_df(spark, rows, SCHEMA), tag="first")
    assert_same_rows(table.read(), rows)
    comments = [field.metadata.get("comment") for field in table.read().schema]
    assert comments == ["Where it is.", None, "What it is."]
    assert (table.commit().tag, table.commit().description) == ("first", "Some things.")


def test_read_uses_partition_pruning_and_predicate_pushdown(spark, table, capsys):
    table.replace(create_df(spark, [("a", 1, "x"), ("b", 2, "y")], SCHEMA))
    table.rewrite(
        [("a",)], create_df(spark, [("b", 1, "moved"), ("a", 3, "z")], SCHEMA)
    )
    filtered_df = table.read().filter("side = 'a' AND id = 1")
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: .*side#\d+ = a", plan) and "EqualTo(id,1)" in plan
    )
    assert filtered_df.isEmpty()


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_or_rejected_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, [("a", 1, "kept")], SCHEMA))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            table.read().selectExpr(
                "side", "id", "string(raise_error('lost')) AS value"
            )
        )

    def reject_write(written_df):
        assert written_df.isEmpty()
        raise ValueError("too few rows")

    with pytest.raises(ValueError):
        table.replace(table.read().limit(0), check=reject_write)
    assert_same_rows(table.read(), [("a", 1, "kept")])


def test_append_is_idempotent_before_and_after_compaction(spark, table):
    for batch_id in (1, 2, 3, 3, 4, 5, 5):
        table.append(
            create_df(spark, [("a", batch_id, None)], SCHEMA), f"batch {batch_id}"
        )
        assert table.commit().number == batch_id
    table.compact()
    table.append(create_df(spark, [("a", 5, None)], SCHEMA), "batch 5")
    assert_same_rows(table.read(), [("a", batch_id, None) for batch_id in range(1, 6)])
    assert len(table.commit().folders) == 1


def test_upserts_apply_in_order_and_rewrite_only_affected_buckets(
    spark, tmp_path, capsys
):
    spec = TableSpec(
        "things", "Some things.", key=["id"], derived={"bucket": "id % {buckets}"}
    )
    table = Table(spark, str(tmp_path), spec)
    expected = {}
    for step, keys in enumerate([range(40), [1, 2, 99], [], [2]]):
        folders_before, rows = table.commit().folders, [
            ("a", key, f"step {step}") for key in keys
        ]
        table.upsert(create_df(spark, rows, SCHEMA))
        expected |= {row[1]: row for row in rows}
        assert_same_rows(table.read(), expected.values())
        assert len(set(folders_before) - set(table.commit().folders)) <= len(keys)
    table.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and not re.search(
        "Join|Aggregate|Exchange", plan
    )


def test_live_view_shows_latest_commit_and_hides_uncommitted_writes(
    spark, table, monkeypatch
):
    table.replace(create_df(spark, [], SCHEMA))
    spark.sql(f"CREATE OR REPLACE TEMP VIEW live_things AS {table.live_sql()}")
    assert spark.table("live_things").isEmpty()
    for rows in ([("a", 1, "x"), ("b", 2, "y")], [("a", 3, "z")]):
        table.replace(create_df(spark, rows, SCHEMA))
        assert_same_rows(spark.table("live_things"), rows)
    monkeypatch.setattr(Table, "_publish", lambda table, commit: None)
    table.replace(create_df(spark, [("a", 4, "unfinished")], SCHEMA))
    assert_same_rows(spark.table("live_things"), rows)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    snapshot_df = table.replace(create_df(spark, [("a", 1, "old")], SCHEMA))
    table.replace(snapshot_df.selectExpr("side", "id", "'new' AS value"))
    assert_same_rows(snapshot_df, [("a", 1, "old")])
    assert_same_rows(table.read(), [("a", 1, "new")])


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    commit_file = Location(spark, str(tmp_path / "1.json"))
    commit_file.publish_text("é")
    with pytest.raises(FileExistsError):
        commit_file.publish_text("second")
    assert commit_file.read_text() == "é"

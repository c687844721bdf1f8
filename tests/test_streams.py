"""Streaming jobs produce the same table regardless of record order, batching and restarts."""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from storeatlas.queries import RUN_TIME, streams
from storeatlas.sources.inputs import Inputs
from storeatlas.sources.tables import Table
from storeatlas.sources.warehouse import Warehouse
from storeatlas.streaming.jobs import STATE_SETTINGS, start_job
from tests.odd_world import generate_edge_case_tables
from tests.support import (
    SqlModel,
    assert_same_rows,
    to_sorted_tuples,
    parse_utc,
    write_inputs,
)

DEFINITIONS = {
    "staged_updates": "stream_stage_updates",
    "validated_updates": "stream_gps_validation",
    "store_state": "stream_latest_store_state",
    "exact_survivors": "stream_exact_dedup",
    "store_history": "stream_store_history",
    "hourly_quality": "stream_hourly_quality_alerts",
    "feed_silences": "stream_feed_silences",
    "cross_feed_matches": "stream_cross_feed_matches",
}


@pytest.mark.parametrize("job", DEFINITIONS)
def test_recovers_from_crash_with_out_of_order_batches(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path / "in", {"communes": generate_edge_case_tables()["communes"]}
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    options = {"now": RUN_TIME} if job == "feed_silences" else {}
    records = pq.read_table(f"{odd_dir}/feed_updates.parquet")
    arrival_order = random.Random(1).sample(range(len(records)), len(records))
    landing_dir = tmp_path / "in" / "feed_updates.parquet"
    landing_dir.mkdir()

    def write_files_and_run(*parts: int) -> None:
        for part in parts:
            pq.write_table(
                records.take(arrival_order[part::3]), landing_dir / f"{part}.parquet"
            )
        start_job(
            job, inputs, warehouse, files_per_batch=1, **options
        ).awaitTermination()

    def publish_then_crash(table, commit, publish=Table._publish):
        publish(table, commit)
        if table.spec.name in (job, "feed_loads") and commit.tag == "batch-1":
            raise InterruptedError(
                "stopped after the write, before the batch was marked done"
            )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "_publish", publish_then_crash)
        write_files_and_run(0, 1)
    write_files_and_run(2)

    model = SqlModel(odd_dir)
    assert_same_rows(warehouse[job].read(), model.result(DEFINITIONS[job]))
    assert all(spark.conf.get(setting, None) is None for setting in STATE_SETTINGS)
    if job == "staged_updates":
        quarantined_sql = "SELECT update_id FROM feed_updates EXCEPT SELECT update_id FROM complete_records"
        assert_same_rows(
            warehouse["quarantined_updates"].read().select("update_id"),
            model.select(quarantined_sql),
        )


def test_ongoing_silence_duration_increases_without_new_data(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    warehouse = Warehouse(spark)
    durations = []
    for _ in range(2):
        start_job("feed_silences", inputs, warehouse).awaitTermination()
        ongoing_df = warehouse["feed_silences"].read().filter("silent_until IS NULL")
        durations.append(ongoing_df.selectExpr("max(silent_hours)").first()[0])
    assert durations[0] < durations[1]


def test_rerun_without_new_files_matches_fresh_run(spark, tmp_path):
    loaded_at = parse_utc("2025-11-10 00:00")
    records = [(1, "TH", 1, "ZORVA", 47.0, 2.0, loaded_at, loaded_at)]
    dirs = write_inputs(tmp_path / "in", {"feed_updates": records}), str(
        tmp_path / "out"
    )
    for hours, status in ((12, None), (13, "warn"), (61, "error")):
        result_df = streams.stream_feed_silences(
            spark, *dirs, now=loaded_at + timedelta(hours=hours)
        )
        assert to_sorted_tuples(result_df) == (
            [("TH", loaded_at, None, hours, status)] if status else []
        )


@pytest.mark.parametrize(
    ("job", "most_read"),
    [
        ("store_history", {"store_history": 3, "store_records": 2}),
        ("cross_feed_matches", {"store_sightings": 3, "cross_feed_matches": 1}),
    ],
)
def test_small_late_batch_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, job, most_read
):
    inputs = Inputs(spark, str(tmp_path / "in"))
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    landing_dir = tmp_path / "in" / "feed_updates.parquet"
    landing_dir.mkdir(parents=True)

    def write_files_and_run(source: str, store_ids: range, days: range) -> None:
        events = [
            (store_id, parse_utc("2025-09-01") + timedelta(day))
            for store_id in store_ids
            for day in days
        ]
        records = [
            (
                hash((source, n)),
                source,
                store_id,
                f"ZORVA MARKET {event_time:%j}",
                40.0 + store_id,
                2.0,
                event_time,
                event_time,
            )
            for n, (store_id, event_time) in enumerate(events)
        ]
        write_inputs(tmp_path / source, {"feed_updates": records})
        table = pq.read_table(tmp_path / source / "feed_updates.parquet")
        pq.write_table(table, landing_dir / f"{source}.parquet")
        start_job(job, inputs, warehouse).awaitTermination()

    write_files_and_run("TH", range(12), range(0, 30, 2))
    rows_before = warehouse[job].read().count()
    partitions_read = {}
    original_scan = Table._scan

    def scan_and_count_partitions(table, folders, schema):
        partitions_read[table.spec.name] = len(
            {folder.partition("/")[2] for folder in folders}
        )
        return original_scan(table, folders, schema)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_scan", scan_and_count_partitions)
        write_files_and_run("GI", range(1), range(22, 23))
    assert all(
        partitions_read[name] <= max_partitions
        for name, max_partitions in most_read.items()
    )
    assert warehouse[job].read().count() == rows_before + 1

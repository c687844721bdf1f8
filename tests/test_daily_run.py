"""Test the daily run and maintenance jobs across multiple days. Data is synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from storeatlas.cli import EXIT_BLOCKED, main
from storeatlas.history import upkeep
from storeatlas.plans import maintenance
from storeatlas.plans.daily_run import STAGES, DailyRun, select_stages
from storeatlas.plans.release_gate import RELEASE_SUITES
from storeatlas.queries import read_dimension
from storeatlas.sources.inputs import Inputs
from storeatlas.sources.schemas import COMMUNE_FILE_SCHEMA
from storeatlas.sources.tables import Table
from storeatlas.sources.warehouse import Warehouse
from tests.support import (
    SqlModel,
    assert_same_rows,
    create_df,
    to_sorted_tuples,
    parse_utc,
    write_inputs,
)

MONDAY, TUESDAY, WEDNESDAY = (parse_utc(f"2025-11-{day} 06:00") for day in (10, 11, 12))


def write_small_feeds(input_dir, *th_stores: tuple) -> str:
    return write_inputs(
        input_dir,
        {
            "th_magasins": [(*store, 2.001, MONDAY) for store in th_stores],
            "gi_magasins": [
                (70, "KIPLO BELMIRE", Decimal("47.021"), Decimal("2.021"), MONDAY)
            ],
            "communes": [
                ("01001", "Belmire", "01000", "01", "Dép", "1", "Région", 47.0, 2.0)
            ],
        },
    )


def fail_before_commit(monkeypatch, table_name: str) -> None:
    """Simulate a job killed after writing the table's data but before committing it."""
    original_publish = Table._publish

    def publish_or_fail(table, commit):
        if table.spec.name == table_name:
            raise InterruptedError(table_name)
        original_publish(table, commit)

    monkeypatch.setattr(Table, "_publish", publish_or_fail)


def test_history_accumulates_across_failures_and_reruns(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "out")
    monday_dir = write_small_feeds(
        tmp_path / "mon", (1, "ZORVA BELMIRE", 47.001), (2, "BO BELMIRE", 47.011)
    )
    DailyRun(spark, monday_dir, output_dir, MONDAY).build()
    initial_load = to_sorted_tuples(read_dimension(spark, output_dir))

    tuesday_dir = write_small_feeds(
        tmp_path / "tue", (1, "ZORVA BELMIRE", 47.002), (3, "NU BELMIRE", 47.031)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch, "dimension")
        DailyRun(spark, tuesday_dir, output_dir, TUESDAY).build()
    assert to_sorted_tuples(read_dimension(spark, output_dir)) == initial_load

    run = DailyRun(spark, tuesday_dir, output_dir, TUESDAY)
    assert list(run.build().values()) == ["reused", "reused", "reused", "built"]
    assert set(run.build().values()) == {"reused"}
    run.build(["dimension"], force=True)
    DailyRun(spark, tuesday_dir, output_dir, WEDNESDAY).build(["dimension"])
    assert_same_rows(
        run.table("dimension").select(
            "magasin_id", "latitude", "valid_from", "valid_to", "is_current"
        ),
        [
            ("1", 47.001, MONDAY, TUESDAY, False),
            ("1", 47.002, TUESDAY, None, True),
            ("2", 47.011, MONDAY, None, True),
            ("3", 47.031, TUESDAY, None, True),
            ("70", 47.021, MONDAY, None, True),
        ],
    )
    assert not run.check(RELEASE_SUITES).blocked


def test_corrected_feed_overwrites_version_from_same_run(spark, tmp_path):
    for latitude in (47.001, 47.002):
        input_dir = write_small_feeds(tmp_path / "in", (1, "ZORVA BELMIRE", latitude))
        run = DailyRun(spark, input_dir, str(tmp_path / "out"), MONDAY)
        assert set(run.build().values()) == {"built"}
    versions_df = (
        run.table("dimension")
        .filter("magasin_id = '1'")
        .select("latitude", "is_current")
    )
    assert_same_rows(versions_df, [(47.002, True)])


def test_select_stages():
    assert select_stages("enriched") == ("enriched",)
    assert select_stages("deduplicated", upstream=True) == STAGES[:2]
    assert select_stages("deduplicated", downstream=True) == STAGES[1:]


def test_fail_fast_stops_checks_at_first_error(spark, odd_dir, tmp_path):
    check_result = DailyRun(spark, odd_dir, str(tmp_path), MONDAY).check(fail_fast=True)
    assert check_result.blocked
    results_df = Warehouse(spark, str(tmp_path))["check_verdicts"].read()
    assert set(to_sorted_tuples(results_df.select("suite"))) == {("feeds",)}


def test_archive_failure_or_rerun_does_not_lose_or_duplicate_rows(
    spark, odd_dir, monkeypatch
):
    inputs = Inputs(spark, odd_dir)
    warehouse = Warehouse(spark)
    expected = SqlModel(odd_dir).result("archive_old_versions")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch, "dimension")
        maintenance.archive(inputs, warehouse, MONDAY)
    assert_same_rows(maintenance.read_all_tiers(inputs, warehouse), expected)
    for _ in range(2):
        assert_same_rows(maintenance.archive(inputs, warehouse, MONDAY), expected)
    with pytest.raises(ValueError, match="archived"):
        maintenance.restore(inputs, warehouse, parse_utc("2022-06-01"))


def test_repair_and_restore_are_idempotent(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    warehouse = Warehouse(spark)
    assert not maintenance.repair(inputs, warehouse).filter("repaired").isEmpty()
    assert maintenance.repair(inputs, warehouse).filter("repaired").isEmpty()
    first_result, second_result = (
        maintenance.restore(inputs, warehouse, parse_utc("2024-06-01"))
        for _ in range(2)
    )
    assert_same_rows(second_result, first_result)


def test_restore_with_missing_rows_is_not_committed(spark, odd_dir, monkeypatch):
    warehouse = Warehouse(spark)
    monkeypatch.setattr(
        upkeep, "roll_back", lambda dimension_df, timestamp: dimension_df.limit(1)
    )
    with pytest.raises(maintenance.WriteValidationError):
        maintenance.restore(Inputs(spark, odd_dir), warehouse, MONDAY)
    assert not warehouse["dimension"].exists()


def test_successive_commune_snapshots_are_upserted(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path))
    warehouse = Warehouse(spark)

    def upsert_snapshot(*communes: str) -> dict[str, str]:
        lines_df = create_df(
            spark,
            enumerate(f"{c},,,,,,47.0,2.0" for c in communes),
            COMMUNE_FILE_SCHEMA,
        )
        report_df = maintenance.upsert_communes(lines_df, inputs, warehouse)
        return dict(to_sorted_tuples(report_df.select("code_insee", "change_type")))

    assert upsert_snapshot("1,Belmire", "2,Éclavon") == {"1": "added", "2": "added"}
    assert upsert_snapshot("1,Belmira", "3,Y") == {
        "1": "changed",
        "2": "retired",
        "3": "added",
    }
    assert upsert_snapshot("1,Belmira", "3,Y") == {"1": "same", "3": "same"}
    assert_same_rows(
        warehouse["communes"].read().select("nom_standard", "is_retired"),
        [("Belmira", False), ("Éclavon", True), ("Y", False)],
    )


def test_command_line(spark, tmp_path, odd_dir, capsys):
    input_dir = write_small_feeds(tmp_path / "in", (1, "ZORVA BELMIRE", 47.001))
    output_dir = str(tmp_path / "out")
    path_args = ["--input", input_dir, "--output", output_dir]
    csv_path = tmp_path / "communes.csv"
    csv_path.write_text(
        "code_insee,nom\r\n01009,Belmire,01999,01,D,1,R,47.0,2.0\r\nbroken\r\n"
    )

    assert main(["load-communes", str(csv_path), *path_args]) == 0
    assert (
        main(["run", *path_args, "--now", "2025-11-10T06:00", "--min-rows", "1"]) == 0
    )
    assert set(
        to_sorted_tuples(read_dimension(spark, output_dir).select("code_postal"))
    ) == {("01999",)}
    assert (
        main(["check", "--input", odd_dir, "--output", output_dir, "--suite", "feeds"])
        == EXIT_BLOCKED
    )

    capsys.readouterr()
    main(
        [
            "sql",
            "SELECT line_no, problem FROM commune_edition_rejects",
            "--output",
            output_dir,
        ]
    )
    main(["query", "stores_as_of", "--input", output_dir, "--instant", "2025-11-11"])
    stdout = capsys.readouterr().out
    assert "field_count" in stdout and "ZORVA BELMIRE" in stdout

"""Command-line interface to build, check and maintain the store dimension."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from storeatlas.plans import maintenance, monitoring
from storeatlas.plans.daily_run import STAGES, DailyRun, select_stages
from storeatlas.plans.release_gate import SUITES, GateResult
from storeatlas.queries.catalog import QUERIES
from storeatlas.rules import Rules
from storeatlas.session import build_session
from storeatlas.sources.commune_file import read_lines
from storeatlas.sources.inputs import Inputs
from storeatlas.sources.warehouse import Warehouse
from storeatlas.streaming.jobs import JOBS, start_job

# Exit code used when a data quality error blocks the release.
EXIT_BLOCKED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("storeatlas").setLevel(logging.INFO)
    return (
        options.action(SparkSession.getActiveSession() or build_session(), options) or 0
    )


def _build_daily_run(
    spark: SparkSession, options: argparse.Namespace, **kwargs
) -> DailyRun:
    rules = Rules(
        **{rule.name: getattr(options, rule.name) for rule in dataclasses.fields(Rules)}
    )
    return DailyRun(spark, options.input, options.output, options.now, rules, **kwargs)


def _get_exit_code(gate_result: GateResult) -> int:
    gate_result.verdicts.filter("status != 'pass'").show(100, truncate=False)
    gate_result.summary().show()
    return EXIT_BLOCKED if gate_result.blocked else 0


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build the dimension from the feeds, then check it. Rerun with the same --now to resume."""
    run = _build_daily_run(
        spark, options, full_refresh=options.full_refresh, keep_lineage=options.lineage
    )
    stages = STAGES
    if options.stage:
        stages = select_stages(options.stage, options.upstream, options.downstream)
    run.report(run.build(stages, options.force)).show()
    return _get_exit_code(run.check()) if "dimension" in stages else 0


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run data quality checks on the tables from a previous run."""
    suites = options.suite or SUITES
    return _get_exit_code(
        _build_daily_run(spark, options).check(suites, options.fail_fast)
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from incoming records."""
    inputs = Inputs(spark, options.input)
    warehouse = Warehouse(spark, options.output)
    job = start_job(
        options.job, inputs, warehouse, options.interval, options.files_per_batch
    )
    job.awaitTermination()


def _load_communes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a commune CSV file and upsert it into the reference table used by later runs."""
    lines = read_lines(spark, options.file)
    warehouse = Warehouse(spark, options.output)
    maintenance.load_communes(lines, warehouse)
    changes = maintenance.upsert_communes(
        lines, Inputs(spark, options.input), warehouse
    )
    changes.groupBy("change_type").count().show()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the queries shown by `list`."""
    query = QUERIES[options.name]
    params = inspect.signature(query).parameters
    if "instant" in params and not options.instant:
        raise SystemExit(f"{options.name} needs --instant")
    kwargs = {
        "output_dir": options.output,
        "run_time": options.now,
        "now": options.now,
        "last_day": options.now.date(),
        "instant": options.instant,
        "trained_until": options.instant or options.now,
    }
    result = query(
        spark, options.input, **{key: kwargs[key] for key in kwargs if key in params}
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=60)


def _trace(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the source records for a version created by a run with --lineage."""
    lineage = maintenance.read_lineage(
        Warehouse(spark, options.output), options.magasin_key
    )
    lineage.show(options.rows, truncate=False)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files left by repeated appends to a table. Stop its stream first."""
    Warehouse(spark, options.output)[options.table].compact()


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement on the output tables and monitoring views; SHOW TABLES lists them."""
    warehouse = Warehouse(spark, options.output)
    if "dimension" in warehouse.register_views():
        monitoring.publish_views(warehouse, options.now)
    spark.sql(options.statement).show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storeatlas", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe every ready-made query.")
    now = datetime.now(UTC).replace(microsecond=0)

    def add_command(name: str, action, required: Sequence[str] = ("input", "output")):
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        sub.add_argument(
            "--input", required="input" in required, help="folder of input tables"
        )
        sub.add_argument(
            "--output", required="output" in required, help="folder of written tables"
        )
        sub.add_argument(
            "--now", type=datetime.fromisoformat, default=now, help="run time, UTC"
        )
        return sub

    run = add_command("run", _run)
    run.add_argument("--full-refresh", action="store_true", help="discard the history")
    run.add_argument("--lineage", action="store_true", help="keep origins from now on")
    run.add_argument("--stage", choices=STAGES, help="build only this stage")
    run.add_argument("--upstream", action="store_true", help="and the stages before it")
    run.add_argument(
        "--downstream", action="store_true", help="and the stages after it"
    )
    run.add_argument("--force", action="store_true", help="rebuild finished stages too")
    _add_rule_arguments(run)

    check = add_command("check", _check)
    check.add_argument(
        "--suite", action="append", choices=SUITES, help="run only these checks"
    )
    check.add_argument(
        "--fail-fast", action="store_true", help="stop at the first error"
    )
    _add_rule_arguments(check)

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    stream.add_argument("--files-per-batch", type=int)

    add_command("load-communes", _load_communes).add_argument("file")

    query = add_command("query", _query, required=["input"])
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--instant", type=datetime.fromisoformat, help="to view, restore or train to"
    )
    query.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")

    trace = add_command("trace", _trace, required=["output"])
    trace.add_argument("magasin_key")
    trace.add_argument("--rows", type=int, default=20, help="how many rows to show")

    add_command("compact", _compact, required=["output"]).add_argument("table")

    sql = add_command("sql", _sql, required=["output"])
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def _add_rule_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("rules", "explained in storeatlas/rules.py")
    for rule in dataclasses.fields(Rules):
        flag = "--" + rule.name.replace("_", "-")
        arg_type = type(rule.default)
        if arg_type is bool:
            group.add_argument(flag, action="store_true")
        else:
            group.add_argument(
                flag, type=arg_type, default=rule.default, metavar=str(rule.default)
            )

"""Built-in jobs and reports, each taking a Spark session and an input directory.

Jobs that write take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Reports given an `output_dir` read the dimension and communes stored there.
Time-dependent queries take a timestamp parameter with a fixed default, so calls with only the two
required arguments are deterministic.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from storeatlas.plans.chain import StoreChain
from storeatlas.plans.maintenance import read_latest_communes, read_latest_dimension
from storeatlas.rules import DEFAULT_RULES, Rules
from storeatlas.sources.inputs import Inputs
from storeatlas.sources.warehouse import Warehouse

RUN_TIME = datetime(2025, 11, 10, 6, tzinfo=UTC)


def build_store_chain(
    spark: SparkSession,
    input_dir: str,
    run_time: datetime = RUN_TIME,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> StoreChain:
    """Build the store pipeline for the feeds in `input_dir`, using any communes in `output_dir`."""
    communes = read_communes(spark, input_dir, output_dir) if output_dir else None
    return StoreChain(Inputs(spark, input_dir), run_time, rules, communes)


def read_dimension(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the dimension stored in `output_dir` or `input_dir`, falling back to the input table."""
    return read_latest_dimension(
        Inputs(spark, input_dir), Warehouse(spark, output_dir or input_dir)
    )


def read_communes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the communes stored in `output_dir` or `input_dir`, falling back to the input table."""
    return read_latest_communes(
        Inputs(spark, input_dir), Warehouse(spark, output_dir or input_dir)
    )

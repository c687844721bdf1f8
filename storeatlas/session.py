"""Spark session configuration and checkpointing of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Much of the work is expensive per row, so even small shuffles benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A run generates several hundred classes, which are reused across micro-batches and iterations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; without `master`, spark-submit sets it."""
    builder = SparkSession.builder.appName("storeatlas").config(
        map=DEFAULT_SPARK_CONF | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="storeatlas-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output directory."""
    return f"{get_checkpoint_dir(spark)}/storeatlas-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, for iterative jobs and reads that benefit from column pruning.

    A checkpoint inherits the planner's size estimate, which compounds on every iteration until
    planning takes longer than execution. Reading back from Parquet resets the estimate.
    """
    work_dir = new_work_dir(df.sparkSession)
    df.write.parquet(work_dir, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(work_dir)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound work, regardless of data size."""
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(conf_key, None) is None:
        return cores
    return max(int(spark.conf.get(conf_key)), cores)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"

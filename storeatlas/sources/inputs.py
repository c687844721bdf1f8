"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storeatlas.functions.sql import exprs, literal
from storeatlas.session import task_count
from storeatlas.sources.files import Location
from storeatlas.sources.schemas import FEED_UPDATES_SCHEMA, INPUT_SCHEMAS

FEED_TABLES = {"TH": "th_magasins", "GI": "gi_magasins"}

# Limit micro-batch size per task, so an interruption loses little progress on a backlog.
BYTES_PER_TASK = 256 * 2**20


@dataclass(frozen=True)
class Inputs:
    """Reads input tables with explicit schemas to avoid schema inference scans.

    If `feeds_as_of` is set, the feeds are point-in-time snapshots rebuilt from the feed updates.
    """

    spark: SparkSession
    folder: str
    feeds_as_of: datetime | None = None

    def location(self, table: str) -> Location:
        """Return a table's location, whether or not it exists."""
        return Location(self.spark, self._path(table))

    def table(self, table: str) -> DataFrame:
        """Read one of the tables in `INPUT_SCHEMAS`."""
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self._path(table))

    def feed(self, source: str) -> DataFrame:
        """Read one raw feed, adding `source_system` and casting the coordinates to doubles."""
        feed_df = (
            self._past_feed(source)
            if self.feeds_as_of
            else self.table(FEED_TABLES[source])
        )
        return feed_df.selectExpr(
            f"{literal(source)} AS source_system",
            "id",
            "name",
            "double(latitude) AS latitude",
            "double(longitude) AS longitude",
            "source_loaded_at",
        )

    def feeds(self) -> DataFrame:
        """Return the union of both raw feeds."""
        return self.feed("TH").unionByName(self.feed("GI"))

    def feed_tables(self) -> list[str]:
        """Return the names of the tables that `feeds` reads."""
        return ["feed_updates"] if self.feeds_as_of else list(FEED_TABLES.values())

    def update_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the feed updates as a stream that picks up new files as they arrive."""
        # By default, Spark skips files more than a week older than the latest one.
        reader = self.spark.readStream.schema(FEED_UPDATES_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger", task_count(self.spark) * BYTES_PER_TASK
            )
        # Spark can stream from a single file only if the path is a glob pattern.
        return reader.parquet(self._path("{feed_updates}"))

    def _past_feed(self, source: str) -> DataFrame:
        """Return each store's latest record loaded before `feeds_as_of`, even if incomplete."""
        latest_expr = "max(struct(changed_at, update_id, name, latitude, longitude, source_loaded_at))"
        return (
            self.table("feed_updates")
            .filter(f"source_system = {literal(source)}")
            .filter(f"source_loaded_at < {literal(self.feeds_as_of)}")
            .groupBy("id")
            .agg(*exprs(f"{latest_expr} AS newest"))
            .select("id", "newest.*")
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

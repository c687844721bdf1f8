"""Partitioned Parquet tables with atomic commits.

Every write goes to new directories and becomes visible only once a numbered commit file lists them.
Reads scan the directories in the latest commit, so the previous snapshot stays intact until then,
and a job can read the table it is writing. A change rewrites only the affected partitions. Files
are never overwritten or deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storeatlas.operators.skew import lookup
from storeatlas.session import materialize, task_count
from storeatlas.sources.files import Location

# Partition column values, as they appear in directory names.
Partition = tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """A table's description, key columns and physical layout.

    `partition_by` is for low-cardinality columns, and each file is sorted by `cluster_by`.
    `derived` maps hidden partition columns to SQL expressions. In these, `{buckets}` is a bucket
    count based on the parallelism of the cluster that first writes the table.
    """

    name: str
    description: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Commit:
    """Metadata for one snapshot of a table."""

    number: int = 0
    tag: str | None = None
    description: str = ""
    schema: dict = field(default_factory=dict)
    buckets: int = 0
    folders: Sequence[str] = ()


class Table:
    """A table stored under `folder`. A write's `tag` lets a restarted job detect its own commit."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        column_descriptions: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{folder}/{spec.name}"
        self._notes = column_descriptions or {}
        self._levels = [*spec.partition_by, *spec.derived]

    def commit(self) -> Commit:
        """Return the latest commit, or commit 0 if no write has been committed."""

        def is_missing(number: int) -> bool:
            return not self._commit_file(number).exists()

        # Commit numbers are contiguous, so an exponential search avoids listing every commit.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self._read_commit(latest)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._commit_file(1).exists()

    def partitions(self) -> set[Partition]:
        """Return the partitions in the latest commit."""
        return set(map(_parse_partition, self.commit().folders))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that the rows of `df` belong to."""
        if not self._levels:
            return {()}
        partitions_df = self._with_derived(df).selectExpr(
            *(f"string({c})" for c in self._levels)
        )
        return set(map(tuple, partitions_df.distinct().collect()))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, isolated from later writes."""
        commit = self._written_commit()
        folders = [
            f
            for f in commit.folders
            if partitions is None or _parse_partition(f) in partitions
        ]
        return self._scan(folders, StructType.fromJson(commit.schema))

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        commit = self._written_commit()
        previous_folders = set(self._read_commit(commit.number - 1).folders)
        added_folders = [
            folder for folder in commit.folders if folder not in previous_folders
        ]
        return self._scan(added_folders, StructType.fromJson(commit.schema))

    def live_sql(self) -> str:
        """Build a SELECT that resolves the latest commit at query time, for use in views."""
        df = self.read()
        if not self.commit().folders:
            # Spark SQL infers the schema from a file, so an empty table needs a placeholder.
            placeholder_dir = "/".join(
                [_new_write_dir(), *(f"{column}=0" for column in self._levels)]
            )
            df.drop(*self._levels).write.parquet(f"{self.path}/{placeholder_dir}")
        cast_exprs = (
            f"CAST({name} AS {data_type}) AS {name}" for name, data_type in df.dtypes
        )
        folder_expr = " || '/' || ".join(
            f"'{column}=' || {column}" for column in ["write", *self._levels]
        )
        latest_folders_sql = (
            f"SELECT max_by(folders, number) FROM json.`{self.path}/_commits/*.json`"
        )
        return (
            f"SELECT {', '.join(cast_exprs)} FROM parquet.`{self.path}`"
            f" WHERE array_contains(({latest_folders_sql}), {folder_expr})"
        )

    def replace(
        self,
        df: DataFrame,
        tag: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the written rows.

        `check` validates the written rows before the commit, and can abort it by raising.
        """
        last_commit = self.commit()
        schema = self._described(df)
        folders = self._write(df.to(schema))
        written_df = self._scan(folders, schema)
        if check:
            check(written_df)
        self._publish(self._next(last_commit, tag, schema, folders))
        return written_df

    def rewrite(
        self, partitions: Collection[Partition], df: DataFrame, tag: str | None = None
    ) -> None:
        """Atomically truncate `partitions` and append `df`, whose rows may be in any partition."""
        last_commit = self.commit()
        schema = (
            StructType.fromJson(last_commit.schema)
            if last_commit.number
            else self._described(df)
        )
        retained_folders = [
            folder
            for folder in last_commit.folders
            if _parse_partition(folder) not in partitions
        ]
        self._publish(
            self._next(
                last_commit, tag, schema, retained_folders + self._write(df.to(schema))
            )
        )

    def append(self, df: DataFrame, tag: str) -> None:
        """Append `df` unless the latest commit already has this tag, making retries idempotent."""
        if self.commit().tag != tag:
            self.rewrite((), df, tag)

    def add_missing(self, df: DataFrame) -> None:
        """Insert rows whose key is not in the table; without a key, compare all columns."""
        if self.exists():
            key_columns = self.spec.key or df.columns
            df = lookup(df, self.read().select(*key_columns), key_columns, "left_anti")
        self.rewrite((), df)

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Update rows with matching keys and insert the rest. A key must not change partition."""
        affected_partitions = set()
        if self.exists():
            df, key_columns = materialize(df), self.spec.key
            affected_partitions = self.partitions_of(df)
            df = lookup(
                self.read(affected_partitions),
                df.select(*key_columns),
                key_columns,
                "left_anti",
            ).unionByName(df)
        self.rewrite(affected_partitions, df, tag)

    def compact(self) -> None:
        """Compact the table to one directory per partition, typically after many appends."""
        self.replace(self.read(), self.commit().tag)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).to(
            schema
        )

    def _write(self, df: DataFrame) -> list[str]:
        """Write `df` to uncommitted directories and return their relative paths."""
        write_dir = _new_write_dir()
        sort_columns = [*self._levels, *self.spec.cluster_by]
        if self.spec.derived:
            # Rebalance so that each task does not write a small file to every derived partition.
            df = self._with_derived(df).hint("rebalance", *sort_columns)
        if sort_columns:
            df = df.sortWithinPartitions(*sort_columns)
        df.write.partitionBy(*self._levels).parquet(
            f"{self.path}/{write_dir}", compression="zstd"
        )
        leaf_dirs = Location(
            self.spark, f"{self.path}/{write_dir}" + "/*=*" * len(self._levels)
        ).matches()
        return [leaf_dir[leaf_dir.rindex(write_dir) :] for leaf_dir in leaf_dirs]

    def _with_derived(self, df: DataFrame) -> DataFrame:
        for name, expr in self.spec.derived.items():
            df = df.selectExpr(
                "*", f"{expr.format(buckets=self.commit().buckets)} AS {name}"
            )
        return df

    def _described(self, df: DataFrame) -> StructType:
        schema = df.schema.toNullable()
        for column in schema:
            description = self._notes.get(column.name)
            column.metadata = {"comment": description} if description else {}
        return schema

    def _next(
        self,
        last_commit: Commit,
        tag: str | None,
        schema: StructType,
        folders: Sequence[str],
    ) -> Commit:
        description = self.spec.description
        return Commit(
            last_commit.number + 1,
            tag,
            description,
            schema.jsonValue(),
            last_commit.buckets,
            folders,
        )

    def _written_commit(self) -> Commit:
        commit = self.commit()
        if not commit.number:
            raise FileNotFoundError(f"table {self.path} has not been written")
        return commit

    def _read_commit(self, number: int) -> Commit:
        if not number:
            return Commit(buckets=task_count(self.spark))
        return Commit(**json.loads(self._commit_file(number).read_text()))

    def _commit_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/_commits/{number:012d}.json")

    def _publish(self, commit: Commit) -> None:
        self._commit_file(commit.number).publish_text(json.dumps(asdict(commit)))


def _new_write_dir() -> str:
    # The "w" prefix stops Spark from inferring a numeric type for the partition value.
    return f"write=w{uuid.uuid4().hex}"


def _parse_partition(folder: str) -> Partition:
    return tuple(segment.partition("=")[2] for segment in folder.split("/")[1:])

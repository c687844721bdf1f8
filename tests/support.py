"""Unoptimized reference implementations of the Spark jobs and helpers for comparing results."""

from __future__ import annotations

import io
import math
import random
import re
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storeatlas.queries import sql
from storeatlas.sources.schemas import DIMENSION_SCHEMA, INPUT_SCHEMAS


class SqlModel:
    """Run the reference SQL in DuckDB over an input directory, materializing each query once."""

    def __init__(self, input_dir: str):
        self.connection = duckdb.connect()
        self._built = set()
        for table in INPUT_SCHEMAS:
            path = Path(input_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
            )

    def result(self, name: str) -> pa.Table:
        for step in sql.steps(name):
            if step not in self._built:
                self.connection.execute(
                    f"CREATE TABLE {step} AS {sql.definitions()[step]}"
                )
                self._built.add(step)
        return self.select(f"FROM {name}")

    def rows(self, name: str) -> list[dict]:
        return self.result(name).to_pylist()

    def select(self, statement: str) -> pa.Table:
        return pa.table(self.connection.sql(statement))


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def version(
    key: str,
    store_id: str,
    start: str = "2024-01-01",
    end: str | None = None,
    **overrides,
) -> tuple:
    """Build a synthetic dimension row, marked current unless `end` is given."""
    defaults = {
        "magasin_key": key,
        "magasin_id": store_id,
        "source_system": "TH",
        "nom_magasin": "ZORVA BELMIRE",
        "latitude": 47.0,
        "longitude": 2.0,
        "coords_dans_plage_france": True,
        "valid_from": parse_utc(start),
        "valid_to": end and parse_utc(end),
        "is_current": end is None,
    }
    return tuple(
        (defaults | overrides).get(column) for column in DIMENSION_SCHEMA.names
    )


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_inputs(input_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write input tables as Parquet. Tuples must follow each schema's column order."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, INPUT_SCHEMAS[name]), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with timestamps converted to UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    utc_rows = (
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in rows
    )
    return sorted(utc_rows, key=_row_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual, expected = to_sorted_tuples(actual), to_sorted_tuples(expected)
    count_message = f"{len(actual)} rows, {len(expected)} expected"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{count_message}; first difference: {actual_row} instead of {expected_row}"
    assert len(actual) == len(expected), count_message


def shuffled_rows(rows: DataFrame) -> int:
    """Execute the DataFrame and return the total row count across its shuffle stages."""
    rows.collect()
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue())
    return round(sum(map(float, counts)))


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def name_similarity(left: str, right: str) -> float:
    edit_ratio = Fraction(
        edit_distance(left.upper(), right.upper()), max(len(left), len(right), 1)
    )
    return (10**6 - math.floor(edit_ratio * 10**6 + Fraction(1, 2))) / 10**6


def distance_km(start: tuple[float, float], end: tuple[float, float]) -> float:
    lat_term, lon_term = (
        math.sin(math.radians(b - a) / 2) ** 2 for a, b in zip(start, end)
    )
    cos_lat_product = math.cos(math.radians(start[0])) * math.cos(math.radians(end[0]))
    return (
        2 * 6371 * math.asin(min(1, math.sqrt(lat_term + cos_lat_product * lon_term)))
    )


def generate_coordinates(
    count: int, jitter_deg: float, rng: random.Random
) -> list[tuple[float, float]]:
    """Generate random coordinates near an inland point, the antimeridian and the North Pole."""
    centres = rng.choices(
        [(47.0, 2.0), (-13.0, 180.0), (90 - jitter_deg, 0.0)], [3, 1, 1], k=count
    )
    return [
        (
            lat + rng.uniform(-jitter_deg, jitter_deg),
            (lon + rng.uniform(-jitter_deg, jitter_deg) + 180) % 360 - 180,
        )
        for lat, lon in centres
    ]

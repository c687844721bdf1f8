"""Parser for the yearly commune file, a nine-column CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeatlas.functions.sql import literal
from storeatlas.operators.scans import sum_before, with_scans
from storeatlas.session import materialize
from storeatlas.sources.schemas import COMMUNES_SCHEMA

# A field is either quoted, with inner quotes doubled, or unquoted, with any inner quotes balanced.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^",]++|"[^",]*+")*+)'
VALID_QUOTING_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
FIELD_COUNT_PATTERN = (
    rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(COMMUNES_SCHEMA) - 1}}}\z"
)
HEADER_OR_EMPTY_PATTERN = r'\A(?:\z|("?)code_insee\1(?:,|\z))'
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a commune file into `line_no` (1-based) and `csv_line` columns."""
    lines_df = spark.read.text(path).selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    )
    numbered_df = with_scans(
        materialize(lines_df), ["file"], ["block", "place"], {"n": sum_before("1")}
    )
    return numbered_df.selectExpr("n + 1 AS line_no", "value AS csv_line")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse data lines into string fields, with the first validation error, if any, in `problem`."""
    string_schema = ", ".join(f"{column} string" for column in COMMUNES_SCHEMA.names)
    error_conditions = {
        "unclosed_quote": """regexp_count(csv_line, '"') % 2 = 1""",
        "misplaced_quote": f"csv_line NOT RLIKE {literal(VALID_QUOTING_PATTERN)}",
        "field_count": f"csv_line NOT RLIKE {literal(FIELD_COUNT_PATTERN)}",
        "missing_code": "code_insee IS NULL",
        "missing_name": "nom_standard IS NULL",
        "bad_latitude": f"latitude_centre NOT RLIKE {literal(DECIMAL_PATTERN)}",
        "bad_longitude": f"longitude_centre NOT RLIKE {literal(DECIMAL_PATTERN)}",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in error_conditions.items()
    )
    return (
        lines_df.filter(f"csv_line NOT RLIKE {literal(HEADER_OR_EMPTY_PATTERN)}")
        .withColumn("fields", F.from_csv("csv_line", string_schema, CSV_OPTIONS))
        .selectExpr(
            "line_no",
            "csv_line",
            *(
                f"nullif(fields.{column}, '') AS {column}"
                for column in COMMUNES_SCHEMA.names
            ),
        )
        .selectExpr("*", f"CASE {when_clauses} END AS problem")
    )


def accepted_communes(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines cast to the commune schema, with their `line_no`."""
    cast_exprs = (
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in COMMUNES_SCHEMA
    )
    return parsed_df.filter("problem IS NULL").selectExpr("line_no", *cast_exprs)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines, each with its first validation error."""
    return parsed_df.filter("problem IS NOT NULL").select(
        "line_no", "csv_line", "problem"
    )

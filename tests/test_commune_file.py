"""Test commune CSV parsing, including round trips from a CSV writer. Data is synthetic."""

from __future__ import annotations

import csv
import io
import random

from storeatlas.sources.commune_file import (
    accepted_communes,
    parse_lines,
    read_lines,
    rejected_lines,
)
from storeatlas.sources.schemas import COMMUNE_FILE_SCHEMA
from tests.support import assert_same_rows, create_df


def test_csv_fields_round_trip(spark):
    rng = random.Random(9)
    lines, expected = [], []
    for line_no in range(3000):
        fields = [
            "".join(rng.choices("0é ,\"\\#\t\n\r'", k=rng.randrange(n < 2, 5)))
            for n in range(7)
        ]
        fields[1] *= 9000 if line_no == 0 else 1
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerow([*fields, "-07.50", ""])
        lines.append((line_no, buffer.getvalue().removesuffix("\r\n")))
        expected.append((line_no, *(field or None for field in fields), -7.5, None))
    assert_same_rows(
        accepted_communes(parse_lines(create_df(spark, lines, COMMUNE_FILE_SCHEMA))),
        expected,
    )


def test_malformed_lines_are_rejected_with_reason(spark):
    reasons_by_line = {
        '1,"open,,,,,,1,2': "unclosed_quote",
        '1,"a""b,,,,,,1,2': "unclosed_quote",
        '1,"a"b,,,,,,1,2': "misplaced_quote",
        "1,a,,,,,,1": "field_count",
        "1,a,,,,,,1,2,": "field_count",
        '"",a,,,,,,1,2': "missing_code",
        "1,,,,,,,1,2": "missing_name",
        "1,a,,,,,,+1,2": "bad_latitude",
        "1,a,,,,,,1.,2": "bad_latitude",
        "1,a,,,,,,1,2 ": "bad_longitude",
        "1,a,,,,,,1,2\n": "bad_longitude",
    }
    lines_df = create_df(
        spark,
        enumerate([*reasons_by_line, "", "code_insee", "code_insee,x"]),
        COMMUNE_FILE_SCHEMA,
    )
    assert_same_rows(
        rejected_lines(parse_lines(lines_df)).drop("line_no"), reasons_by_line.items()
    )
    assert (
        accepted_communes(parse_lines(lines_df)).filter("latitude_centre > 0").isEmpty()
    )


def test_line_numbers_follow_file_order(spark, tmp_path):
    lines = ["" if n % 7 == 0 else f"ligne é {n}" for n in range(1, 500)]
    csv_path = tmp_path / "communes.csv"
    csv_path.write_bytes("\r\n".join(lines).encode())
    assert_same_rows(read_lines(spark, str(csv_path)), enumerate(lines, 1))

"""Test scalar expressions on edge cases where engines and formulas tend to disagree."""

from __future__ import annotations

import hashlib
import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from storeatlas.functions import geo, keys, numbers, text, timeline
from storeatlas.functions.geo import Position
from storeatlas.functions.sql import literal
from tests import support
from tests.support import create_df, parse_utc


@pytest.fixture
def check(spark):
    """Return a helper that checks a SQL expression against ``(*inputs, expected)`` cases."""

    def assert_expression(expression: str, schema: str, *cases: tuple) -> None:
        result_df = create_df(spark, [case[:-1] for case in cases], schema).selectExpr(
            expression
        )
        assert result_df.toArrow().column(0).to_pylist() == [case[-1] for case in cases]

    return assert_expression


def test_similarity(check):
    check(
        text.similarity("a", "b"),
        "a string, b string",
        ("ZORVA BELMIRE", "zorva belmire", 1.0),
        ("ÉVRA", "EVRA", 0.75),
        ("ABCDEFGHIJ", "ABCxxxxxxx", 0.3),
        ("A" * 20, "A" * 17, 0.85),
        ("A" * 128, "A" * 127, 0.992187),
        ("ß", "SS", 1.0),
        ("ß", "A", -1.0),
        ("🛒A", "A", 0.5),
        ("", "", 1.0),
        (None, "A", None),
    )


def test_extract_city(check):
    check(
        text.extract_city("name"),
        "name string",
        ("ZORVA ST-BELMIRE", "ST-BELMIRE"),
        ("ZORVA - BELMIRE", "ZORVA - BELMIRE"),
        ("- BELMIRE", "BELMIRE"),
        ("SUPER Z ÉVRA ", "Z ÉVRA"),
        ("CAFÉ L'éCLAVON", "CAFÉ L'ÉCLAVON"),
        ("ZORVA Y", "ZORVA Y"),
        *(
            (name, None)
            for name in ("ZORVA 2", "Zorva Bel", " ZORVA", "ZORVA BEL\n", "Y", "", None)
        ),
    )


def test_brand_extraction_and_name_helpers(check):
    check(
        text.extract_brand("n"),
        "n string",
        ("  zorva b", "ZORVA"),
        ("a\tb c", "A\tB"),
        (" ", None),
    )
    check(
        text.normalize_name("n"),
        "n string",
        ("L'Écla-Vôn  2", "L ECLA VON"),
        (None, None),
    )
    check(text.drop_first_word("n"), "n string", ("A B C", "B C"), ("A", "A"))
    check(text.drop_last_word("n"), "n string", ("A B C", "A B"), ("A", None))


def test_haversine(check):
    check(
        geo.haversine_km(Position("a", "b"), Position("c", "d")),
        "a double, b double, c double, d double",
        (48.8534, 2.3698, 48.8535, 2.3699, pytest.approx(0.01331, abs=1e-5)),
        (0.0, 179.5, 0.0, -179.5, pytest.approx(111.195, abs=1e-3)),
        (10.0, 20.0, 10.0, 20.0, 0.0),
        (None, 0.0, 0.0, 0.0, None),
        *(
            (n / 10, 0.0, -n / 10, 180.0, pytest.approx(math.pi * 6371))
            for n in range(900)
        ),
    )


def test_destination_point_is_at_requested_distance(check):
    destination = geo.destination_point(geo.POSITION, "bearing", "40")
    check(
        geo.haversine_km(geo.POSITION, destination),
        "latitude double, longitude double, bearing double",
        *(
            (lat, 179.9, bearing, pytest.approx(40))
            for lat in (-60.0, 0.0, 90.0)
            for bearing in (0.0, 1.0, 4.0)
        ),
    )


def test_position_flags(check):
    flags = f"array({geo.in_mainland()}, {geo.has_whole_degree()}, {geo.has_two_decimals()})"
    check(
        flags,
        "latitude double, longitude double",
        (41.0, -5.5, [True, True, True]),
        (51.5, 10.000001, [False, False, True]),
        (48.85, 2.3522, [True, False, True]),
        (40.999999, 2.3522, [False, False, False]),
    )


def test_severity_levels_exclude_lower_bound(check):
    cases = {
        1.0: "OK",
        1.001: "MINEURE",
        10.0: "MINEURE",
        50.0: "MAJEURE",
        50.1: "CRITIQUE",
        None: "OK",
    }
    check(geo.severity_level("km"), "km double", *cases.items())


def test_percent_rounds_half_away_from_zero(check):
    check(
        numbers.percent("part", "whole", decimals=2),
        "part bigint, whole bigint",
        (201, 20_000, 1.01),
        (-201, 20_000, -1.01),
        (1, 3, 33.33),
        (10**13, 3 * 10**13, 33.33),
        (1, 0, None),
    )


def test_fixed_point_rounds_shortest_decimal_representation(check):
    cases = {
        2.00005: Decimal("2.0001"),
        -2.00005: Decimal("-2.0001"),
        4.9e-5: Decimal("0.0000"),
    }
    check(numbers.fixed_point("x", 4), "x double", *cases.items())


def test_counts_hour_boundaries_crossed(check):
    check(
        timeline.boundaries_crossed("a", "b", timeline.HOUR),
        "a timestamp, b timestamp",
        (parse_utc("2025-01-01 10:59"), parse_utc("2025-01-01 11:01"), 1),
        (parse_utc("2025-01-01 11:00"), parse_utc("2025-01-01 10:59"), -1),
        (parse_utc("1969-12-31 23:30"), parse_utc("1970-01-01 00:30"), 1),
    )


def test_key_generation(check):
    def md5(value: str) -> str:
        return hashlib.md5(value.encode()).hexdigest()

    check(
        keys.golden_key("name", geo.POSITION),
        "name string, latitude double, longitude double",
        ("ÉA", 47.1234, -1.5, md5("ÉA-47123400--1500000")),
        ("B", 0.0000005, -0.0, md5("B-1-0")),
    )
    paris_time = datetime(2025, 11, 10, 7, tzinfo=timezone(timedelta(hours=1)))
    check(
        keys.version_key(paris_time),
        "magasin_id string, source_system string",
        ("512", "TH", md5("512-TH-2025-11-10 06:00:00")),
    )
    check(
        f"{keys.surrogate_key('a', 'b')} = {keys.surrogate_key('b', 'a')}",
        "a string, b string",
        (None, "", False),
    )


@pytest.mark.parametrize(
    "value",
    [
        "it's \\ here",
        True,
        -7,
        1e-7,
        date(2024, 2, 29),
        parse_utc("2025-01-01 00:00:00.000001"),
    ],
)
def test_literals_round_trip(spark, value):
    assert support.to_sorted_tuples(spark.sql(f"SELECT {literal(value)}")) == [(value,)]

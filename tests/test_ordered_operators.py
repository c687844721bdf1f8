"""Check that scans and interval joins return the same rows with and without hot-key handling."""

from __future__ import annotations

import random
from functools import partial

import pytest

from storeatlas.operators import intervals, scans
from tests.support import assert_same_rows, create_df

INTERVAL_SCHEMA = "key string, id int, valid_from int, valid_to int"


@pytest.mark.parametrize("max_window_rows", [10**6, 20])
def test_scans_match_brute_force(spark, max_window_rows):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", None, str(n % 40)]), n // 50, n, rng.randrange(99))
        for n in range(400)
    ]
    expected = []
    for row in rows:
        before = [
            other[3] for other in rows if other[0] == row[0] and other[2] < row[2]
        ]
        after = [other[3] for other in rows if other[0] == row[0] and other[2] > row[2]]
        lag_and_lead = (before[-1] if before else None, after[0] if after else None)
        expected.append(
            (*row, *lag_and_lead, sum(before), sum(after), max(before, default=None))
        )

    scan_fns = (
        scans.previous,
        scans.following,
        scans.sum_before,
        scans.sum_after,
        scans.max_before,
    )
    result_df = scans.with_scans(
        create_df(
            spark, rng.sample(rows, len(rows)), "key string, day int, id int, value int"
        ),
        ["key"],
        ["day", "id"],
        {f"scan_{n}": scan_fn("value") for n, scan_fn in enumerate(scan_fns)},
        max_window_rows,
    )
    assert_same_rows(result_df, expected)


@pytest.fixture(params=[False, True], ids=["plain", "hot"])
def hot(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(
            intervals, "with_scans", partial(scans.with_scans, max_window_rows=30)
        )
        monkeypatch.setattr(intervals, "STARTS_PER_CHUNK", 4)
    return request.param


def generate_intervals(open_end: int | None) -> list[tuple]:
    """Generate short, long, open-ended, empty and inverted intervals, many with the same start."""
    rng = random.Random(2)
    rows = []
    for n in range(240):
        start = rng.randrange(150)
        length = rng.choice([-9, 0, 1, 1, 2, 3, 5, 40])
        end = open_end if start > 100 and n % 9 == 0 else start + length
        rows.append((rng.choice(["hot", str(n % 30)]), n, start, end))
    return rows


def test_detects_overlapping_periods(spark, hot):
    rows = generate_intervals(open_end=999)
    expected_pairs = [
        (a, b)
        for a in rows
        for b in rows
        if a[0] == b[0] and a[2] < b[2] < a[3] and a[2] < b[3]
    ]
    intervals_df = create_df(spark, rows, INTERVAL_SCHEMA)
    overlaps_df = intervals.overlapping_periods(
        intervals_df, ["key"], "id", max_listed=4 if hot else 1000
    )
    assert_same_rows(
        overlaps_df.select("key", "earlier.*", "later.*"),
        [(a[0], *a[2:], *b[2:]) for a, b in expected_pairs],
    )
    assert_same_rows(
        intervals.periods_overlapping_earlier(intervals_df, ["key"], "id"),
        {b for _, b in expected_pairs},
    )


def test_point_in_time_join_selects_latest_effective_period(spark, hot):
    rows = generate_intervals(open_end=None)
    lookup_points = [
        (key, as_of) for key in ("hot", "3", "4", "unknown") for as_of in range(-1, 200)
    ]
    lookup_rows = [(*point, n) for n, point in enumerate(lookup_points)]

    def get_expected_period_id(key, as_of, _):
        active_periods = [
            (p[2], p[1])
            for p in rows
            if p[0] == key and p[2] <= as_of and (p[3] is None or as_of < p[3])
        ]
        return max(active_periods)[1] if active_periods else None

    result_df = intervals.with_effective_period(
        create_df(spark, lookup_rows, "key string, instant int, n int"),
        create_df(spark, rows, INTERVAL_SCHEMA),
        ["key"],
        at="instant",
        row_id="n",
        period_id="id",
        max_listed=4 if hot else 1000,
    )
    assert_same_rows(
        result_df.select("n", "period.id"),
        [(row[2], get_expected_period_id(*row)) for row in lookup_rows],
    )

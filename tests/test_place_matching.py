"""Place matching agrees with a brute-force search. Names and typos are synthetic."""

from __future__ import annotations

import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storeatlas.functions.geo import Position
from storeatlas.operators import name_index
from storeatlas.operators.name_index import NameIndex
from storeatlas.operators.name_search import shortlists_by_broadcast
from storeatlas.operators.places import PlaceMatcher
from storeatlas.session import task_count
from tests.support import (
    assert_same_rows,
    distance_km,
    create_df,
    generate_coordinates,
    name_similarity,
)

names = st.text("ABß É🛒", max_size=12) | st.text("AB", min_size=30, max_size=80)


def to_folded_text_arrays(texts: list[str]) -> tuple[np.ndarray, ...]:
    folded = np.array([text.upper() for text in texts], object)
    return folded, *(np.fromiter(map(len, strings), int) for strings in (folded, texts))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(names, max_size=8),
    st.lists(names, max_size=5),
    st.sampled_from([0.3, 0.5]),
)
def test_name_index_finds_exactly_the_closest_names(
    indexed_names, texts, min_similarity
):
    with patch.object(name_index, "NAMES_PER_BANK", 2):
        text_rows, name_rows = NameIndex(*to_folded_text_arrays(indexed_names)).closest(
            *to_folded_text_arrays(texts), 1 - min_similarity
        )
    for row, text in enumerate(texts):
        scores = [name_similarity(text, name) for name in indexed_names]
        closest = [
            n
            for n, score in enumerate(scores)
            if score == max(scores) and score >= min_similarity
        ]
        assert sorted(name_rows[text_rows == row]) == closest


@pytest.fixture(scope="module")
def places_and_rows():
    rng = random.Random(3)

    def generate_name() -> str:
        return "".join(rng.choices("abcé ", k=rng.choice([0, 3, 5, 7, 9, 70])))

    places = [
        (n, generate_name(), *position)
        for n, position in enumerate(generate_coordinates(150, 1.5, rng))
    ]
    places += [(900 + n, *place[1:]) for n, place in enumerate(places[:10])]
    rows = [
        (n, generate_name() if n % 9 else None, *position)
        for n, position in enumerate(generate_coordinates(200, 3, rng))
    ]
    return places, rows


@pytest.fixture(params=[1000, 60], ids=["broadcast", "sharded"])
def frames(request, spark, places_and_rows):
    places, rows = places_and_rows
    places_df = create_df(
        spark, places, "code int, label string, lat double, lon double"
    )
    return (
        PlaceMatcher(
            places_df, "label", Position("lat", "lon"), max_broadcast_rows=request.param
        ),
        create_df(
            spark, rows, "id int, text string, latitude double, longitude double"
        ),
    )


def test_nearest_place(places_and_rows, frames):
    (places, rows), (matcher, query_df) = places_and_rows, frames
    expected = []
    for row_id, _, *position in rows:
        km, code = min((distance_km(position, place[2:]), place[0]) for place in places)
        expected.append((row_id, code, km) if km < 100 else (row_id, None, None))
    result_df = matcher.with_nearest(query_df, "nearest", 100.0)
    assert_same_rows(
        result_df.selectExpr("id", "nearest.place.code", "nearest.km"), expected
    )


@pytest.mark.parametrize("or_within_km", [0.0, 50.0])
def test_best_place_by_name(places_and_rows, frames, or_within_km):
    (places, rows), (matcher, query_df) = places_and_rows, frames
    expected = []
    for row_id, text, *position in rows:
        scored = [
            (-name_similarity(text, name), distance_km(position, centre), code)
            for code, name, *centre in (places if text is not None else ())
        ]
        candidates = [
            entry for entry in scored if -entry[0] > 0.6 or entry[1] < or_within_km
        ]
        expected.append((row_id, min(candidates)[2] if candidates else None))
    result_df = matcher.with_best_by_name(query_df, "best", "text", 0.6, or_within_km)
    assert_same_rows(result_df.select("id", "best.place.code"), expected)


@pytest.mark.parametrize("settled_above", [None, 0.7])
def test_name_search_uses_all_tasks_for_small_inputs(
    spark, places_and_rows, settled_above
):
    places, rows = places_and_rows
    places_df = create_df(
        spark, places, "code int, label string, lat double, lon double"
    )
    query_df = create_df(
        spark, rows, "id int, text string, latitude double, longitude double"
    )
    matcher = PlaceMatcher(places_df, "label", Position("lat", "lon"))
    target = "storeatlas.operators.places.shortlists_by_broadcast"
    with patch(target, wraps=shortlists_by_broadcast) as search_spy:
        matcher.with_best_by_name(
            query_df.repartition(3), "best", "text", 0.6, 0.0, settled_above
        )
    texts_df = search_spy.call_args.args[0].selectExpr(
        "spark_partition_id() AS task", "*"
    )
    assert len({row.task for row in texts_df.collect()}) == task_count(spark)

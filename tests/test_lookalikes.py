"""Check the fuzzy join against a brute-force comparison. Names and typos are synthetic."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from storeatlas.operators import lookalikes
from storeatlas.operators.lookalikes import lookalike_pairs
from storeatlas.queries.duplicates import approx_duplicate_pairs
from tests.odd_world import add_typos
from tests.support import (
    assert_same_rows,
    distance_km,
    create_df,
    generate_coordinates,
    name_similarity,
    write_inputs,
)

SCHEMA = "id int, name string, latitude double, longitude double, kind int"
BASE_NAMES = [
    "",
    "AB",
    "ZORVA BELMIRE",
    "zorva belmire",
    "STRAßE ÉCLAVON 🛒",
    "AAAAAAAAAAAAAAAAAAAA",
    "KIPLO SAINT-AUBRÈNE-SOUS-BOIS LES HALLES",
]


def generate_stores(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    positions = generate_coordinates(count, 0.006, rng) + [(47.0, 2.0)] * (count // 2)
    rows = [
        (n, add_typos(rng.choice(BASE_NAMES), rng.randrange(5), rng), *position, n % 2)
        for n, position in enumerate(positions)
    ]
    return [*rows, (-1, None, 47.0, 2.0, 0), (-2, "AB", None, 2.0, 0)]


LEFT = generate_stores(120, 1)
RIGHT = generate_stores(80, 2)


def brute_force_pairs(threshold: float, same_kind: bool = False) -> list[tuple]:
    return [
        (a[0], b[0], score, km)
        for a in LEFT[:-2]
        for b in RIGHT[:-2]
        if (a[4] == b[4] or not same_kind)
        and (km := distance_km(a[2:4], b[2:4])) <= 0.5
        and (score := name_similarity(a[1], b[1])) >= threshold
    ]


def run_similarity_join(spark, threshold: float, **options):
    left_df = create_df(spark, LEFT, SCHEMA)
    right_df = create_df(spark, RIGHT, SCHEMA)
    pairs_df = lookalike_pairs(left_df, right_df, threshold, 0.5, **options)
    return pairs_df.selectExpr(
        "a.id AS a", "b.id AS b", "name_similarity", "distance_km"
    )


@pytest.mark.parametrize(
    ("threshold", "max_cell_pairs"),
    [(0.85, 10**6), (0.85, 2000), (0.7, 0), (0.5, 0), (1.0, 0)],
)
def test_similarity_join_matches_brute_force(spark, threshold, max_cell_pairs):
    assert_same_rows(
        run_similarity_join(spark, threshold, max_cell_pairs=max_cell_pairs),
        brute_force_pairs(threshold),
    )


def test_salted_blocks_with_extra_join_key(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "ROWS_PER_SALT", 3)
    pairs_df = run_similarity_join(spark, 0.85, max_cell_pairs=0, within=["kind"])
    assert_same_rows(pairs_df, brute_force_pairs(0.85, same_kind=True))


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_grid_cell_can_span_multiple_arrow_batches(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert_same_rows(
        run_similarity_join(session, 0.85, max_cell_pairs=2000), brute_force_pairs(0.85)
    )


def test_matches_long_names_with_high_edit_distance_in_dense_cell(spark, tmp_path):
    rng = random.Random(8)
    names = [
        "".join(rng.choices("ABCDEFGHIKLMNOPRSTUV 0123", k=79)) for _ in range(1100)
    ]
    edited_names = [
        add_typos(name, 4 + n % 8, rng) if n % 3 else f"{name} (VOIR NOTE1)"
        for n, name in enumerate(names)
    ]
    tables = {
        "th_magasins": [(n, name, 47.0, 2.0, None) for n, name in enumerate(names)],
        "gi_magasins": [
            (n, name, Decimal(47), Decimal(2), None)
            for n, name in enumerate(edited_names)
        ],
        "communes": [
            ("01001", "Belmire", "01000", "01", "Dép", "1", "Région", 47.0, 2.0)
        ],
    }
    pairs_df = approx_duplicate_pairs(spark, write_inputs(tmp_path, tables))
    assert_same_rows(
        pairs_df.select("th_id", "gi_id"), [(n, n) for n in range(len(names))]
    )

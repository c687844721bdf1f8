"""Test that distinct stores at identical coordinates add no shuffle volume. Data is synthetic."""

from __future__ import annotations

import random
from decimal import Decimal
from string import ascii_uppercase

import pytest

from storeatlas.operators.lookalikes import lookalike_pairs
from storeatlas.queries.catalog import QUERIES
from storeatlas.sources.schemas import INPUT_SCHEMAS
from storeatlas.stores import duplicates, successors
from storeatlas.streaming import matches
from tests.support import shuffled_rows, parse_utc, version, write_inputs

STORE_COUNT = 1100
MAX_CELLS_IN_RADIUS = 8


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    rng = random.Random(6)
    timestamp = parse_utc("2025-10-01")
    stores = [
        (n, "".join(rng.choices(ascii_uppercase, k=9)) + " BELMIRE")
        for n in range(STORE_COUNT)
    ]
    tables = dict.fromkeys(INPUT_SCHEMAS, ()) | {
        "th_magasins": [(*store, 47.0, 2.0, timestamp) for store in stores],
        "gi_magasins": [
            (*store, Decimal(47), Decimal(2), timestamp) for store in stores
        ],
        "feed_updates": [
            (id_offset + n, feed, n, name, 47.0, 2.0, timestamp, timestamp)
            for feed, id_offset in (("TH", 0), ("GI", STORE_COUNT))
            for n, name in stores
        ],
        "dim_magasin": [
            version(f"k{n}", f"gone{n}", nom_magasin=name, latitude=47.0, longitude=2.0)
            for n, name in stores
        ],
        "communes": [
            ("01001", "Belmire", "01000", "01", "Dép", "1", "Région", 47.0, 2.0)
        ],
    }
    return write_inputs(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "same_feed_duplicates",
        "record_version_lineage",
        "audit_daily_run",
        "update_dimension_daily",
        "link_store_successors",
        "publish_monitoring_views",
        "resume_stopped_daily_run",
        "stream_cross_feed_matches",
        "gps_correction_effect_on_pairs",
        "manual_review_queue",
        "build_dimension_full_refresh",
    ],
)
def test_matching_shuffles_each_store_once_per_cell(
    spark, crowded_dir, monkeypatch, name
):
    joins = []

    def record_join(left, right, *args, **kwargs):
        joins.append((left, right, lookalike_pairs(left, right, *args, **kwargs)))
        return joins[-1][-1]

    for module in (duplicates, successors, matches):
        monkeypatch.setattr(module, "lookalike_pairs", record_join)
    QUERIES[name](spark, crowded_dir)

    assert joins
    for left_df, right_df, pairs_df in joins:
        assert (
            STORE_COUNT
            <= shuffled_rows(pairs_df)
            <= left_df.count() + MAX_CELLS_IN_RADIUS * right_df.count()
        )
        assert (
            pairs_df.filter("a.name = b.name").select("a.name").distinct().count()
            == STORE_COUNT
        )

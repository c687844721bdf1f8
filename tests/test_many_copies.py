"""Check that pair aggregations scale when both feeds hold many duplicates of one synthetic store."""

from __future__ import annotations

from decimal import Decimal

import pytest

from storeatlas import queries
from storeatlas.analysis import merges
from storeatlas.queries import build_store_chain
from storeatlas.queries.catalog import QUERIES
from storeatlas.stores import clusters
from tests.support import assert_same_rows, write_inputs

TH_COPIES, GI_COPIES = 40_000, 25_000


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    position = (Decimal("47.001"), Decimal("2.001"))
    tables = {
        "th_magasins": [
            (n, "ZORVA BELMIRE", 47.001, 2.001, None) for n in range(TH_COPIES)
        ],
        "gi_magasins": [
            (-n, "ZORVAS BELMIRE", *position, None) for n in range(1, GI_COPIES + 1)
        ],
        "communes": [
            ("01001", "Belmire", "01000", "01", "Dép", "1", "Région", 47.0, 2.0)
        ],
    }
    return build_store_chain(
        spark, write_inputs(tmp_path_factory.mktemp("copies"), tables)
    )


def test_billion_pairs_merge_into_one_golden_record(chain):
    id_count_exprs = (
        f"size(split(original_{source}_id, ','))" for source in ("th", "gi")
    )
    merged_df = chain.deduplicate().selectExpr(
        "nom_magasin", "merge_name_similarity", *id_count_exprs
    )
    assert_same_rows(merged_df, [("ZORVAS BELMIRE", 0.928571, TH_COPIES, GI_COPIES)])
    assert_same_rows(
        merges.compute_similarity_histogram(chain.links).select("pairs"), [(10**9,)]
    )


def test_duplicates_form_one_cluster(chain):
    cluster_counts_df = (
        clusters.assign_clusters(chain.links)
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert_same_rows(
        cluster_counts_df, [(0, TH_COPIES + GI_COPIES, TH_COPIES + GI_COPIES)]
    )


def test_duplicates_are_matched_in_id_order(chain):
    offsets_df = clusters.match_one_to_one(chain.links).selectExpr(
        "th_id - gi_id AS offset"
    )
    assert_same_rows(offsets_df.groupBy("offset").count(), [(GI_COPIES, GI_COPIES)])


def test_candidates_are_counted_without_materializing_pairs(chain):
    counts_df = merges.count_candidates(chain.validated).groupBy("candidates").count()
    assert_same_rows(counts_df, [(GI_COPIES, TH_COPIES)])


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("trace_store_lineage", TH_COPIES + GI_COPIES),
        ("dropped_store_audit", 0),
        ("commune_match_conflicts", 0),
    ],
)
def test_lineage_queries_do_not_aggregate_source_ids(
    spark, chain, monkeypatch, capsys, name, rows
):
    monkeypatch.setattr(queries, "StoreChain", lambda *args: chain)
    result_df = QUERIES[name](spark, chain.inputs.folder)
    result_df.explain()
    assert "original_th_id" not in capsys.readouterr().out + str(
        chain.deduplicated.columns
    )
    assert result_df.count() == rows

"""Test that change detection uses one column-pruned dimension comparison. Data is synthetic."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from storeatlas.history import versioning
from storeatlas.plans.monitoring import count_findings
from storeatlas.queries import RUN_TIME, build_store_chain
from storeatlas.sources.schemas import DIMENSION_SCHEMA
from tests.support import assert_same_rows, create_df, version


@pytest.fixture
def classify(monkeypatch) -> Mock:
    monkeypatch.setattr(versioning, "classify", Mock(wraps=versioning.classify))
    return versioning.classify


@pytest.fixture
def dimension(spark):
    return create_df(spark, [version("a", "1"), version("b", "2")], DIMENSION_SCHEMA)


@pytest.fixture
def stores(spark):
    rows = [
        version("a", "1"),
        version("b", "2", nom_magasin="RENAMED"),
        version("c", "3"),
    ]
    return create_df(spark, rows, DIMENSION_SCHEMA).drop(
        "magasin_key", "valid_from", "valid_to", "is_current"
    )


def test_surrogate_keys_are_generated_only_for_changed_stores(
    stores, dimension, classify
):
    changes_df = versioning.build_change_set(stores, dimension, RUN_TIME).select(
        "magasin_id", "is_current"
    )
    assert_same_rows(changes_df, [("2", False), ("2", True), ("3", True)])
    assert "magasin_key" not in classify.call_args.args[0].columns


def test_audit_reports_classify_changes_once(
    spark, odd_dir, stores, dimension, classify
):
    chain = build_store_chain(spark, odd_dir)
    findings = dict(
        count_findings(dimension, stores, chain, chain.clean_communes).collect()
    )
    assert (findings["classify_store_changes"], findings["dimension_change_set"]) == (
        2,
        3,
    )
    assert classify.call_count == 1

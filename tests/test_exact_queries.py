"""Check that every query with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from storeatlas import queries
from storeatlas.queries import sql
from storeatlas.queries.catalog import QUERIES
from tests.support import SqlModel, assert_same_rows

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.definitions()]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def world(request, spark):
    """Yield the SQL model for an input directory and a future for each selected query.

    Planning dominates the runtime of small queries, so they run concurrently and share one
    cached StoreChain.
    """
    input_dir = request.getfixturevalue(request.param)
    items = (
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in items)

    def run_query(name: str):
        return QUERIES[name](spark, input_dir).toArrow()

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(4) as executor:
        monkeypatch.setattr(queries, "StoreChain", cache(queries.StoreChain))
        yield SqlModel(input_dir), {
            name: executor.submit(run_query, name) for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(world, name):
    model, futures = world
    assert_same_rows(futures[name].result(), model.result(name))


def test_sql_statement_is_self_contained(sample_dir):
    model = SqlModel(sample_dir)
    standalone_result = model.select(sql.statement("run_all_data_checks"))
    assert_same_rows(standalone_result, model.result("run_all_data_checks"))


def test_every_sql_file_is_used_by_a_query():
    assert {step for name in QUERIES_WITH_SQL for step in sql.steps(name)} == set(
        sql.definitions()
    )

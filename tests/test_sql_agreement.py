"""Check that every query with reference SQL matches DuckDB on the sample and edge-case datasets."""

import importlib

import pytest

from tests.support import assert_same_rows, data_dir, run_sql
from tickweave.catalog import QUERIES


def get_reference_sql(query_name: str) -> str | None:
    package = QUERIES[query_name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), query_name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Live tables are tested against the edge-case messages over multiple batches in test_live_tables.py.
BATCH_QUERIES_WITH_SQL = [
    name for name in QUERIES_WITH_SQL if not name.startswith(("stream_", "upsert_"))
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, name):
    input_dir = data_dir("sf0.01")
    assert_same_rows(
        QUERIES[name](spark, input_dir), run_sql(input_dir, get_reference_sql(name))
    )


@pytest.mark.parametrize("name", BATCH_QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, get_reference_sql(name))
    assert expected.num_rows
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)

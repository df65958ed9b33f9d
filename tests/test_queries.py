"""Check every query that has reference SQL against that SQL on the supplied, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from batchwell.registry import discover_queries, get_expected_sql
from tests.support import assert_matches_sql, assert_scalable_plan

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_expected_sql(query)]


@pytest.fixture(autouse=True)
def checked_writes(monkeypatch):
    """Apply the same plan scalability check to intermediate writes as to the final result."""

    def wrap_with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            assert_scalable_plan(writer._df)
            return write(writer, *args, **kwargs)

        return check_and_write

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            wrap_with_plan_check(getattr(DataFrameWriter, method)),
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, supplied_tables, odd_tables, empty_tables, name
):
    data_dirs = [supplied_tables, odd_tables, empty_tables]
    # Jobs this small leave most cores idle, so run the three datasets concurrently.
    with ThreadPoolExecutor(len(data_dirs)) as pool:
        list(pool.map(partial(assert_matches_sql, QUERIES[name], spark), data_dirs))

"""Check that every query with a SQL equivalent matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from pitchwork.plans import preparation
from tests import made_up
from tests.sql_pairs import SQL_BY_QUERY
from tests.support import as_if_large, assert_matches_sql

# These queries must reject a table with no usable rows; their own tests cover that case.
QUERIES_REQUIRING_ROWS = (
    preparation.preprocess_splits,
    preparation.fit_preprocessing_state,
)


def check_queries_concurrently(
    request, spark, data_dir, plan_context=nullcontext()
) -> dict:
    """Check a test class's selected queries concurrently, since one query on small tables leaves most cores idle."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def check_query(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    with plan_context, ThreadPoolExecutor(max_workers=6) as pool:
        return {query: pool.submit(check_query, query) for query in queries}


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, sample_dir):
        return check_queries_concurrently(request, spark, sample_dir)

    @parametrize_queries(SQL_BY_QUERY)
    def test_matches_duckdb(self, outcomes, query):
        outcomes[query].result()


class TestOddRows:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, odd_dir):
        return check_queries_concurrently(request, spark, odd_dir)

    @parametrize_queries(SQL_BY_QUERY)
    def test_matches_duckdb(self, outcomes, query):
        outcomes[query].result()


class TestPlansForLargeTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, odd_dir):
        return check_queries_concurrently(request, spark, odd_dir, as_if_large(spark))

    @parametrize_queries(SQL_BY_QUERY)
    def test_matches_duckdb(self, outcomes, query):
        outcomes[query].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, tmp_path_factory):
        tables = {name: [] for name in made_up.SCHEMAS} | {
            "official_models": made_up.models()
        }
        return check_queries_concurrently(
            request,
            spark,
            made_up.write_tables(tmp_path_factory.mktemp("empty"), **tables),
        )

    @parametrize_queries(
        [query for query in SQL_BY_QUERY if query not in QUERIES_REQUIRING_ROWS]
    )
    def test_matches_duckdb(self, outcomes, query):
        outcomes[query].result()

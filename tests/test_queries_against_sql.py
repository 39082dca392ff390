"""Check each query against its expected schema and the results of its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import assert_same_rows, run_sql

QUERY_MODULES = [
    "staging",
    "kpis",
    "audits",
    "deltas",
    "loads",
    "reports",
    "streams",
    "insights",
]


def get_queries_with_sql():
    for module_name in QUERY_MODULES:
        module = import_module(f"tallyhouse.queries.{module_name}")
        for name, statement in vars(
            import_module(f"tallyhouse.queries.{module_name}_sql")
        ).items():
            query = getattr(module, name.lower(), None)
            if name.isupper() and getattr(query, "__module__", None) == module.__name__:
                yield pytest.param(query, statement, id=query.__name__)


def get_queries_with_expected_columns():
    modules = [
        import_module(f"tallyhouse.queries.{module_name}")
        for module_name in [*QUERY_MODULES, "estimates"]
    ]
    for entry in (
        Path(__file__).with_name("result_columns.txt").read_text().splitlines()[1:]
    ):
        name, columns = entry.split(": ")
        candidates = {getattr(module, name, None) for module in modules} - {None}
        (query,) = (
            func
            for func in candidates
            if func.__module__.startswith("tallyhouse.queries")
        )
        yield pytest.param(query, columns, id=name)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    tests = (item for item in request.session.items if item.module is request.module)
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        query: pool.submit(lambda func: func(spark, folder).toArrow(), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), list(get_queries_with_sql()))
def test_query_matches_reference_sql(folder, results, query, statement):
    result = results[query].result()
    expected = run_sql(folder, statement)
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected.to_pylist())


@pytest.mark.parametrize(
    ("query", "columns"), list(get_queries_with_expected_columns())
)
def test_query_returns_expected_schema(results, query, columns):
    schema = from_arrow_schema(results[query].result().schema)
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == columns
    )

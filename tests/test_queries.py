"""Run every query on sample, edge-case and empty tables, comparing with its reference SQL if any."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession

from tests.comparison import assert_same_rows, plan_of, run_sql
from tillwatch.catalog import QUERIES
from tillwatch.statements import has_statement, load_statement
from tillwatch.storage import materialize

DATA_DIR_FIXTURES = ("awkward_dir", "small_dir", "empty_dir")
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "Python",
    "InPandas",
    "InArrow",
)


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[Row]
    plan: str


def find_forbidden_operators(plan: str) -> list[str]:
    return [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def inspected_writes() -> Iterator[None]:
    """Fail writes that use forbidden operators, since materialization truncates a result's plan."""
    original_init = DataFrameWriter.__init__

    def checked_init(writer: DataFrameWriter, df: DataFrame) -> None:
        assert not find_forbidden_operators(plan_of(df)), plan_of(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", checked_init)
        yield


@pytest.fixture(scope="module")
def outcomes(
    spark: SparkSession, request: pytest.FixtureRequest, inspected_writes: None
) -> Iterator[dict[tuple, Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> QueryResult:
        result_df = QUERIES[name](spark, data_dir)
        return QueryResult(result_df.columns, result_df.collect(), plan_of(result_df))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in ((params["name"], params["folder"]) for params in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, request, name, folder):
    result = outcomes[name, folder].result()
    assert not find_forbidden_operators(result.plan)
    if folder == "awkward_dir":
        assert result.rows
    if has_statement(name):
        columns, expected = run_sql(
            load_statement(name), request.getfixturevalue(folder)
        )
        assert result.columns == columns
        assert_same_rows(result.rows, expected)


def test_materialized_cross_join_is_detected(spark, inspected_writes):
    with pytest.raises(AssertionError, match="Cartesian|NestedLoop"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []

"""Edge-case and empty DataFrame fixtures that every corpus operator must handle."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import documents, edge_case_rows, with_clashing_columns


@pytest.fixture
def odd(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(documents(spark, edge_case_rows()))


@pytest.fixture
def empty(spark: SparkSession) -> DataFrame:
    return documents(spark, [])

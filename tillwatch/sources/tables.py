"""Loaders for the Parquet tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.events import ALERTS, ORDERS, EventKind
from tillwatch.sources.files import FILE_SCHEMA, add_file_metadata


def load_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_history(spark: SparkSession, data_dir: str, kind: EventKind) -> DataFrame:
    """Load the event rows from ``order_history`` or ``alert_history``."""
    return kind.with_time(
        load_table(spark, data_dir, f"{kind.name}_history", kind.table_schema)
    )


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir, ORDERS)


def load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_history(spark, data_dir, ALERTS)


def load_histories(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the order and alert histories."""
    return load_orders(spark, data_dir), load_alerts(spark, data_dir)


def load_files(spark: SparkSession, data_dir: str, kind: EventKind) -> DataFrame:
    """Load the file rows from ``order_files`` or ``alert_files``."""
    return add_file_metadata(
        load_table(spark, data_dir, f"{kind.name}_files", FILE_SCHEMA), kind
    )


def load_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of order and alert file rows, distinguished by the ``kind`` column."""
    return load_files(spark, data_dir, ORDERS).unionByName(
        load_files(spark, data_dir, ALERTS)
    )

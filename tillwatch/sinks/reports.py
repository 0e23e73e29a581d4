"""Report folders with a single data file each, for manual review and spreadsheet import."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

_OPTIONS = {
    "json": {"timeZone": "UTC"},
    "csv": {"timeZone": "UTC", "header": "true", "lineSep": "\n"},
}


def write_report_file(
    df: DataFrame, path: str, file_format: str, sort_columns: Sequence[Column] = ()
) -> None:
    """Write a DataFrame already sorted by ``sort_columns`` to a new folder as a single file."""
    rows = df.coalesce(1)
    # Coalescing may reorder the sorted partitions, so sort again within the write task.
    rows = rows.sortWithinPartitions(*sort_columns) if sort_columns else rows
    rows.write.options(**_OPTIONS[file_format]).format(file_format).save(path)


def read_report_file(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read a report folder, adding each row's 1-based ``position`` in the file."""
    reader = spark.read.schema(schema).options(**_OPTIONS[file_format])
    # Values may contain newlines. A multiLine file is read by one task, so row ids are consecutive.
    rows = reader.option("multiLine", True).format(file_format).load(path)
    return rows.withColumn("position", monotonically_increasing_id() + 1)

"""Helpers for running this package's Python code and accessing files on Spark executors."""

import functools
import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tillwatch.storage import Folder, scratch_path, unique_name

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``work`` once per partition with an iterator over its Arrow record batches."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: iter(work(batches)), from_arrow_schema(schema)
    )


def map_groups(
    rows: DataFrame, key: str, work: Callable[[pa.Table], pa.Table], schema: pa.Schema
) -> DataFrame:
    """Apply ``work`` to each group as a single Arrow table. The caller must bound group sizes."""
    ship_library(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(
        lambda group: work(group), from_arrow_schema(schema)
    )


def map_values(
    spark: SparkSession,
    column: Column,
    work: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
) -> Column:
    """Apply ``work`` to a column as a vectorized Arrow UDF."""
    ship_library(spark)

    def apply(batch: pa.Array) -> pa.Array:
        return work(batch)

    return arrow_udf(apply, from_arrow_type(return_type))(column)


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = Folder(spark, scratch_path(spark, "library"))
    archive_name = f"{unique_name(package_dir.name)}.zip"
    folder.write(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI (shared mount, HDFS, S3, GCS, Azure) to an Arrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    scheme = urlsplit(uri).scheme
    if scheme in ("s3a", "s3n"):
        uri = "s3" + uri.removeprefix(scheme)
    return pyarrow.fs.FileSystem.from_uri(uri)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = resolve_filesystem(uri)
    return fs.open_input_file(path)

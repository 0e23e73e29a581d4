"""Shared streaming utilities: checkpointing, state store settings and restart-safe sinks."""

import contextlib
import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.sinks.table import VersionedTable

# Without watermarks, state grows with key cardinality, so RocksDB keeps it on disk instead of the
# heap. With changelog checkpointing, each batch uploads only its changes.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Local mode only. Hadoop's local file system already writes checksums, and with Spark's default
# checkpoint file manager it spawns several processes for every rename.
SINGLE_PROCESS_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def streaming_session(spark: SparkSession) -> SparkSession:
    """Return a session with the settings of ``spark``, plus streaming defaults for unset keys.

    The original session is not modified, since other threads may be planning queries in it.
    """
    sc = spark.sparkContext
    settings = dict(STREAM_DEFAULTS)
    if sc.master.partition("[")[0] == "local":
        # Every shuffle partition gets a state store, and local mode needs only one per core.
        settings |= SINGLE_PROCESS_DEFAULTS
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return _clone_session(spark, frozenset((settings | spark.conf.getAll).items()))


@functools.lru_cache(maxsize=8)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings - session.conf.getAll.items():
        # Application-level settings cannot be changed per session.
        with contextlib.suppress(AnalysisException):
            session.conf.set(name, value)
    return session


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink, with data and checkpoint stored under ``path``."""

    spark: SparkSession
    path: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` (default: ``availableNow``)."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer.option("checkpointLocation", f"{self.path}/checkpoint")
        return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()


def write_versioned_batches(
    stream: DataFrame,
    output_mode: str,
    path: str,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, int], object],
    read_result: Callable[[], DataFrame] | None = None,
) -> StreamJob:
    """Write each batch exactly once via ``write_batch``, with the batch ID as the table version."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.version:
            write_batch(batch, batch_id)
        else:
            # Already committed before a crash. Spark must still run the batch to rebuild its state.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return StreamJob(stream.sparkSession, path, writer, read_result or table.read)


def upsert_aggregates(
    updates: DataFrame,
    key_columns: Sequence[str],
    path: str,
    partition: Column | None = None,
) -> StreamJob:
    """Upsert a streaming aggregation into a table, writing only the partitions a batch changes."""
    table = VersionedTable(
        updates.sparkSession, f"{path}/table", key_columns, updates.schema, partition
    )
    return write_versioned_batches(updates, "update", path, table, table.update)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, however late its duplicates arrive. Requires update mode.

    ``dropDuplicates`` would send every duplicate of a hot key to one task. Partial aggregation
    combines them before the shuffle, and a row is new if it has appeared in only one batch so far.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )

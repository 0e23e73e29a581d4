"""Count tokens in flat, unindexed token files delimited by an end-of-document token."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    raise_error,
    sequence,
    size,
    when,
)

from tillwatch.llm.tasks import Batches, map_batches, open_file
from tillwatch.operators.skew import get_shuffle_partitions
from tillwatch.storage import materialize

BLOCK_TOKENS = 4 << 20

_BLOCK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "block_start": pa.int64(),
        "ends": pa.list_(pa.int32()),
        "cut_off": pa.bool_(),
    }
)


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens per document in the files under ``path``, each a flat array of ``dtype``.

    ``doc_no`` and ``start`` are the document's zero-based index and token offset in its ``file``.
    ``n_tokens`` includes ``end_id``, so an empty document counts as 1. Tokens after a file's last
    ``end_id`` form a final document with ``terminated`` set to false. An empty file produces no
    rows, and a file truncated mid-token raises an error.

    Each file is scanned in blocks by separate tasks, and a document may span any number of blocks.
    A prefix scan over per-block summaries gives each block the start offset of its first document
    and the number of preceding documents. Tokens are read once and never shuffled.
    """
    scan = functools.partial(_find_document_ends, end_id, dtype, block_tokens)
    block_plan = _plan_blocks(spark, path, np.dtype(dtype).itemsize, block_tokens)
    blocks = materialize(map_batches(block_plan, scan, _BLOCK_SCHEMA))
    index, ends = col("place"), col("ends")
    start = coalesce(col("block_start") + get(ends, index - 1), "carried_start")
    return (
        blocks.join(_prefix_scan_blocks(blocks), ["file", "block_start"])
        .select("*", posexplode(ends).alias("place", "end"))
        .select(
            "file",
            (col("docs_before") + index).alias("doc_no"),
            start.alias("start"),
            (col("block_start") + col("end") - start).alias("n_tokens"),
            (~col("cut_off") | (index < size(ends) - 1)).alias("terminated"),
        )
    )


def _plan_blocks(
    spark: SparkSession, path: str, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Split the files into blocks using only file metadata, without reading their contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    length = col("length")
    num_tokens = when(
        length % token_bytes == 0, (length / token_bytes).cast("bigint")
    ).otherwise(raise_error(concat("path", lit(" ends inside a token"))))
    block_starts = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    return (
        files.where(length > 0)
        .select(col("path").alias("file"), num_tokens.alias("file_tokens"))
        .withColumn("block_start", explode(block_starts))
        .repartition(get_shuffle_partitions(spark))
    )


def _find_document_ends(
    end_id: int, dtype: str, block_tokens: int, batches: Batches
) -> Batches:
    """Yield each block's exclusive document end offsets, relative to the start of the block."""
    itemsize = np.dtype(dtype).itemsize
    for batch in batches:
        for uri, file_tokens, start in zip(*batch.to_pydict().values(), strict=True):
            count = min(block_tokens, file_tokens - start)
            with open_file(uri) as file:
                tokens = np.frombuffer(
                    file.read_at(count * itemsize, start * itemsize), dtype, count
                )
            is_doc_end = tokens == end_id
            truncated = start + count == file_tokens and not is_doc_end[-1]
            is_doc_end[-1] |= truncated
            ends = (np.flatnonzero(is_doc_end) + 1).astype(np.int32)
            yield pa.record_batch(
                [[uri], [start], [ends], [truncated]], schema=_BLOCK_SCHEMA
            )


def _prefix_scan_blocks(blocks: DataFrame) -> DataFrame:
    """Compute the document count and last end offset over the preceding blocks of each file."""
    summaries = blocks.select(
        "file",
        "block_start",
        size("ends").alias("docs"),
        (col("block_start") + array_max("ends")).alias("last_end"),
    )
    window = Window.partitionBy("file").orderBy("block_start")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    return summaries.select(
        "file",
        "block_start",
        coalesce(F.sum("docs").over(window), lit(0)).alias("docs_before"),
        coalesce(F.max("last_end").over(window), lit(0)).alias("carried_start"),
    )

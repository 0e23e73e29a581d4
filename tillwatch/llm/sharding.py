"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using Spark built-ins.

A shard holds the documents whose id hash starts with the shard's prefix. Only shards over the byte
limit are split, on the next hash bit, so all other shards stay stable as the corpus grows. A shard
number is its prefix with a leading 1 bit: the root is 1, and shard n splits into 2n and 2n + 1.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    shiftright,
    xxhash64,
)

from tillwatch.llm.columns import cast_id, leading_bits, text_or_empty, pack_row
from tillwatch.storage import materialize

MAX_SHARD_BYTES = 64 << 20
# Broadcast the directory up to this many shards (about 100 TB of text at the default shard size).
MAX_BROADCAST_SHARDS = 1 << 21

_MAX_DEPTH = 62
# Extra hash bits examined per pass, beyond the depth a uniform distribution would need.
_LOOKAHEAD_BITS = 3


def build_shard_directory(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per non-empty ``shard``: ``depth``, ``n_docs``, ``n_bytes``, ``oversized``.

    Sizes are in UTF-8 bytes of text (0 for null) and include duplicate rows. Rows that share an id,
    including a null id, have the same hash and cannot be split. If they alone exceed the limit, as
    a single very long text can, they get a dedicated shard flagged as ``oversized``.
    """
    sizes = docs.select(
        _hash_id(cast_id(id_col)).alias("hash"), text_bytes(text_col).alias("n_bytes")
    )
    pending = materialize(sizes)
    largest_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0
    shards, min_depth = None, 0
    while True:
        max_depth = min(
            min_depth + (largest_bytes // max_bytes).bit_length() + _LOOKAHEAD_BITS,
            _MAX_DEPTH,
        )
        buckets = materialize(_split_buckets(pending, min_depth, max_depth, max_bytes))
        finalized = buckets.where(~col("must_split")).drop("must_split")
        shards = finalized if shards is None else shards.unionByName(finalized)
        to_split = buckets.where("must_split")
        largest_bytes = to_split.agg(F.max("n_bytes")).first()[0]
        if largest_bytes is None:
            return shards.withColumn("oversized", col("n_bytes") > max_bytes)
        in_shard = _bucket(col("hash"), lit(max_depth)) == col("shard")
        pending = materialize(pending.join(to_split, in_shard, "semi"))
        min_depth = max_depth


def assign_shards(
    docs: DataFrame, directory: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``shard`` column, which is null if the row's bucket has no shard.

    Rows are joined on a directory slot, with roughly as many slots as shards. A shard shallower
    than the directory's global depth spans several slots, while deeper shards share a slot.
    """
    num_shards = directory.count()
    global_depth = (num_shards // 2).bit_length()
    shard, depth = col("shard"), col("depth")
    pad_bits = greatest(global_depth - depth, lit(0))
    prefix = call_function("shiftright", shard, greatest(depth - global_depth, lit(0)))
    slot_range = sequence(
        _shift_left(prefix, pad_bits), _shift_left(prefix + 1, pad_bits) - 1
    )
    slots = directory.select(shard, depth, explode(slot_range).alias("slot"))
    if num_shards <= MAX_BROADCAST_SHARDS:
        slots = broadcast(slots)
    id_hash = col("hash")
    in_shard = (_bucket(id_hash, lit(global_depth)) == col("slot")) & (
        _bucket(id_hash, depth) == shard
    )
    rows = docs.select(
        pack_row(docs.drop("shard")), _hash_id(cast_id(id_col)).alias("hash")
    )
    return rows.join(slots, in_shard, "left").select("row.*", "shard")


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = MAX_SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write all rows to ``shards/shard=N``, then write and return the shard ``directory``.

    Neither output may already exist under ``path``. Large shards are written by multiple tasks.
    """
    directory = build_shard_directory(docs, max_bytes, id_col, text_col)
    writer = assign_shards(docs, directory, id_col).hint("rebalance", "shard").write
    # Empty input creates no partitions, so write an empty unpartitioned file to keep the schema.
    writer.parquet(
        f"{path}/shards", partitionBy=None if directory.isEmpty() else "shard"
    )
    directory.write.parquet(f"{path}/directory")
    return directory


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written by ``write_shards``, including the ``shard`` column."""
    rows = spark.read.parquet(f"{path}/shards")
    return rows.withColumn("shard", col("shard").cast("bigint"))


def fetch_document(
    spark: SparkSession, path: str, doc_id: int, id_col: str = "doc_id"
) -> DataFrame:
    """Return the rows matching ``doc_id``, scanning only the shard that can contain them."""
    in_shard = _bucket(_hash_id(lit(doc_id).cast("bigint")), col("depth")) == col(
        "shard"
    )
    shards = [
        row.shard
        for row in spark.read.parquet(f"{path}/directory").where(in_shard).take(1)
    ]
    return read_shards(spark, path).where(
        col("shard").isin(shards) & (cast_id(id_col) == doc_id)
    )


def text_bytes(text_col: str) -> Column:
    return octet_length(text_or_empty(text_col)).cast("bigint")


def _hash_id(doc_id: Column) -> Column:
    return xxhash64(doc_id)


def _shift_left(value: Column, bits: Column) -> Column:
    return call_function("shiftleft", value.cast("bigint"), bits)


def _bucket(id_hash: Column, depth: Column) -> Column:
    return _shift_left(lit(1), depth) + leading_bits(id_hash, depth)


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split the buckets at ``min_depth`` as far as needed, stopping at ``max_depth``.

    A single histogram at ``max_depth`` is rolled up to size the buckets at every depth in between.
    Only leaves are returned: the first bucket on each path that needs no split or is at the limit.
    """
    hash_prefix = leading_bits("hash", _MAX_DEPTH)
    histogram = sizes.groupBy(_bucket(col("hash"), lit(max_depth)).alias("cell")).agg(
        count("*").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min(hash_prefix).alias("least"),
        F.max(hash_prefix).alias("greatest"),
    )
    depth = col("depth")
    ancestor = call_function("shiftright", col("cell"), max_depth - depth)
    must_split = (F.sum("n_bytes") > max_bytes) & (F.min("least") < F.max("greatest"))
    buckets = (
        histogram.withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy(ancestor.alias("shard"), depth)
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_bytes").alias("n_bytes"),
            must_split.alias("must_split"),
        )
    )
    buckets = materialize(buckets)
    parents = buckets.where("must_split").select(col("shard").alias("parent"))
    leaf_candidates = buckets.where(~col("must_split") | (depth == max_depth))
    children = leaf_candidates.join(
        parents, shiftright("shard", 1) == col("parent"), "semi"
    )
    return children.unionByName(leaf_candidates.where(depth == min_depth))

"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Each source is repeated for as many full epochs as fit in its target. The remainder is sampled from
documents whose hash is below a threshold, found with histograms of size per hash bucket: only the
boundary bucket, where the cumulative size reaches the remainder, is refined. All budgets use the
same hash order, so the mix for a smaller budget is a subset of the mix for a larger one.

No per-source data is collected to the driver, so sources can be high-cardinality, like web domains.
Spark broadcasts the quotas if they are small at runtime; otherwise hot source keys are salted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillwatch.functions.draws import DEFAULT_SEED
from tillwatch.llm.columns import (
    cast_id,
    leading_bits,
    named,
    text_or_empty,
    pack_row,
    word_count,
)
from tillwatch.llm.joins import find_hot_document_keys
from tillwatch.operators.sequences import Sequences, group_sum, running_sum
from tillwatch.operators.skew import salted_join
from tillwatch.operators.stacking import union_by_name
from tillwatch.storage import materialize

_HASH_BITS = 60
_BITS_PER_LEVEL = 6

# A source-to-weight mapping, or a DataFrame of ``source`` and ``weight`` with one row per source.
Weights = Mapping[str | None, float] | DataFrame


@dataclass(frozen=True)
class Mix:
    """Per-source sampling quotas for a corpus under a single budget."""

    corpus: "SizedCorpus"
    quotas: DataFrame

    def accounts(self) -> DataFrame:
        """Return each document's ``size``, source size and ``target``, ``taken`` and ``copies``."""
        return self._with_copies(self.corpus.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * col("copies")).alias("taken"),
            "origin.source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row emitted unchanged once per sampled copy."""
        corpus = self.corpus
        df = self._with_copies(
            corpus.docs.select(pack_row(corpus.docs), *corpus.placement)
        )
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return df.select("row", repeats).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        copies = col("epochs") + (col("hash") < col("threshold")).cast("bigint")
        df = salted_join(df, self.quotas, ["origin"], hot=self.corpus.hot_sources)
        return df.withColumn("copies", copies)


class SizedCorpus:
    """A corpus with precomputed document sizes (word count or custom ``size``) for planning mixes.

    A null source is treated as a separate source, and a null text or size counts as 0. Documents
    are never split, so a source deviates from its target by at most half the size of one document.
    Rows with the same id and text share a hash and are sampled together as one document.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
        size: Column | None = None,
        seed: int = DEFAULT_SEED,
    ):
        doc_hash = xxhash64(lit(seed), cast_id(id_col), text_or_empty(text_col))
        size = word_count(text_or_empty(text_col)) if size is None else size
        doc_size = greatest(size.cast("bigint"), lit(0)).alias("size")
        self.docs = docs
        self.placement = [
            _source_join_key(source_col),
            leading_bits(doc_hash, _HASH_BITS).alias("hash"),
        ]
        self.sizes = materialize(
            docs.select(cast_id(id_col).alias("doc_id"), *self.placement, doc_size)
        )
        self.hot_sources = find_hot_document_keys(self.sizes, "origin")
        # One row per ``source`` with its total ``source_size``.
        self.sources = materialize(
            self.sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
        )

    def total_size(self) -> int:
        return self.sources.agg(F.sum("source_size")).first()[0] or 0

    def mix(self, weights: Weights, budget: float, max_epochs: float = 1) -> Mix:
        return self.nested_mixes(weights, [budget], max_epochs)[0]

    def nested_mixes(
        self, weights: Weights, budgets: Sequence[float], max_epochs: float = 1
    ) -> list[Mix]:
        """Return one mix per budget, computed together in a few passes over the document sizes.

        Each budget is allocated by weight. A source is capped at ``max_epochs`` times its size,
        and the excess is redistributed, or left unallocated once all sources are capped. A source
        without a positive weight gets no allocation.
        """
        if not isinstance(weights, DataFrame):
            schema = pa.schema({"source": pa.string(), "weight": pa.float64()})
            weights_table = pa.table(
                [list(weights), list(weights.values())], schema=schema
            )
            weights = self.docs.sparkSession.createDataFrame(weights_table)
        weighted_sources = materialize(
            self.sources.select(_source_join_key("source"), "source_size")
            .join(
                weights.select(_source_join_key("source"), "weight"), "origin", "left"
            )
            .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
            .withColumn("limit", col("source_size") * float(max_epochs))
        )
        quotas = self._find_thresholds(_allocate_budgets(weighted_sources, budgets))
        return [
            Mix(self, quotas.where(col("budget_no") == n)) for n in range(len(budgets))
        ]

    def _find_thresholds(self, quotas: DataFrame) -> DataFrame:
        """Refine each quota's hash threshold a few bits at a time until it covers the remainder."""
        is_pending = col("missing") > 0
        resolved = [quotas.where(~is_pending)]
        pending = quotas.where(is_pending)
        doc_sizes = self.sizes.where(col("size") > 0)
        shift = _HASH_BITS
        while not pending.isEmpty():
            if shift < _HASH_BITS:
                doc_sizes = doc_sizes.withColumn("bucket", shiftright("hash", shift))
                boundaries = pending.withColumn(
                    "bucket", shiftright("threshold", shift)
                )
                doc_sizes = materialize(
                    doc_sizes.join(boundaries, ["origin", "bucket"], "semi")
                )
            shift -= _BITS_PER_LEVEL
            refined = materialize(_find_boundary_buckets(doc_sizes, pending, shift))
            resolved.append(refined.where(~is_pending))
            pending = refined.where(is_pending)
        return materialize(union_by_name(*resolved).hint("rebalance"))


def _source_join_key(source_col: str) -> Column:
    """Wrap the source column in a struct to get a null-safe join key."""
    return struct(named(source_col).cast("string").alias("source")).alias("origin")


def _allocate_budgets(sources: DataFrame, budgets: Sequence[float]) -> DataFrame:
    """Compute each source's ``target`` per budget, as full ``epochs`` and a ``missing`` remainder.

    Uses water-filling: sources reach their caps in order of limit / weight. Assuming that all
    sources before a given one are capped yields an allocation per unit of weight for the rest,
    and the maximum of these candidates is the correct one.
    """
    ranked = sources.where(col("weight") > 0).withColumn(
        "room", col("limit") / col("weight")
    )
    ranked = Sequences.of(ranked, [], ["room", "origin"]).measure(
        limits=running_sum("limit"),
        weights=running_sum("weight"),
        all_weights=group_sum("weight"),
    )
    allocated = expr("limits - `limit`")
    remaining_weight = expr("all_weights - weights + weight")
    shares = ranked.rows.agg(
        *(F.max((budget - allocated) / remaining_weight) for budget in budgets)
    ).first()
    target = col("target")
    size = greatest("source_size", lit(1))
    return (
        sources.select("*", posexplode(lit([share or 0.0 for share in shares])))
        .withColumn("target", least("limit", col("col") * col("weight")))
        .select(
            col("pos").alias("budget_no"),
            "origin",
            "source_size",
            target,
            floor(target / size).alias("epochs"),
            (target - floor(target / size) * size).alias("missing"),
            lit(0).cast("bigint").alias("threshold"),
        )
    )


def _find_boundary_buckets(
    doc_sizes: DataFrame, quotas: DataFrame, shift: int
) -> DataFrame:
    """Advance each quota to the bucket of ``2**shift`` hashes in which its target is reached.

    A bucket with one distinct hash resolves the quota, and is included if that brings the total
    at least as close to the target.
    """
    start = col("start")
    size = col("size")
    missing = col("missing")
    histogram = (
        doc_sizes.groupBy(
            "origin", shiftleft(shiftright("hash", shift), shift).alias("start")
        )
        .agg(
            F.sum(size).alias("size"),
            (F.min("hash") == F.max("hash")).alias("is_single"),
        )
        .withColumn("parent", shiftright(start, shift + _BITS_PER_LEVEL))
    )
    keyed_quotas = quotas.withColumn(
        "parent", shiftright("threshold", shift + _BITS_PER_LEVEL)
    )
    preceding_size = (
        F.sum(size).over(Window.partitionBy("budget_no", "origin").orderBy(start))
        - size
    )
    is_included = col("is_single") & (2 * missing >= size)
    return (
        histogram.join(keyed_quotas, ["origin", "parent"])
        .withColumn("missing", missing - preceding_size)
        .where((missing > 0) & (missing <= size))
        .withColumn("threshold", start + when(is_included, 1 << shift).otherwise(0))
        .withColumn("missing", when(col("is_single"), 0.0).otherwise(missing))
        .select(*quotas.columns)
    )

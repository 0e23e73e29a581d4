"""Detect gaps in the sequence of stored order ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_if,
    explode,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
)

from tillwatch.functions.amounts import zero_if_null
from tillwatch.operators.distinct import WORD_BITS, pack_ids, unpack_id
from tillwatch.operators.sequences import Sequences, previous_non_null
from tillwatch.operators.stacking import union_by_name
from tillwatch.sources.tables import load_histories


def find_id_gaps(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Find maximal ranges of missing ids between stored ids and count the alerted ids in each.

    Ids are nearly consecutive, so they are packed into 64-bit bitmap words before the first
    shuffle. Only ids that may border a gap or fall inside one are unpacked and sorted.
    """
    packed_ids = union_by_name(
        pack_ids(orders, "order_id").withColumnRenamed("bits", "stored"),
        pack_ids(alerts, "order_id").withColumnRenamed("bits", "alerted"),
    )
    bitmaps = packed_ids.groupBy("word").agg(
        *(zero_if_null(bit_or(name)).alias(name) for name in ("stored", "alerted"))
    )
    order_id = col("order_id")
    is_stored = col("is_stored")
    sorted_markers = Sequences.of(_extract_gap_markers(bitmaps), [], ["order_id"])
    return (
        sorted_markers.measure(
            stored_before=previous_non_null(when(is_stored, order_id))
        )
        .rows.where(~col("continues_run"))
        .groupBy((col("stored_before") + 1).alias("gap_start"))
        .agg(
            F.max(when(is_stored, order_id)).alias("stored_after"),
            count_if(~is_stored).alias("alerted_ids"),
        )
        .where(col("stored_after") > col("gap_start"))
        .select("gap_start", (col("stored_after") - 1).alias("gap_end"), "alerted_ids")
    )


def _extract_gap_markers(bitmaps: DataFrame) -> DataFrame:
    """Unpack the endpoints of each word's runs of stored ids, plus ids found only in alerts."""
    stored = col("stored")
    continuation_mask = stored.bitwiseAND(shiftleft(stored, 1))
    interior_mask = continuation_mask.bitwiseAND(shiftrightunsigned(stored, 1))
    marker_mask = stored.bitwiseOR(col("alerted")).bitwiseXOR(interior_mask)

    def is_bit_set(bits: Column) -> Column:
        return getbit(bits, "place") == 1

    return (
        bitmaps.withColumn("place", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .where(is_bit_set(marker_mask))
        .select(
            unpack_id("word", col("place")).alias("order_id"),
            is_bit_set(stored).alias("is_stored"),
            is_bit_set(continuation_mask).alias("continues_run"),
        )
    )


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ranges of missing order ids and how many are known to exist from alerts."""
    return find_id_gaps(*load_histories(spark, data_dir))

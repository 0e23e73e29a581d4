"""Exact id sets represented as bitmaps.

Ids are packed into 64-bit words before the first shuffle. This compresses consecutive ids by up
to 64x, adds no overhead for sparse ids, and turns set union into a bitwise OR.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    when,
)

from tillwatch.operators.skew import partition, estimate_task_count

WORD_BITS = 64
_WORD_SHIFT = 6


def pack_ids(df: DataFrame, key: str, *keep_cols: str) -> DataFrame:
    """Encode each non-null id as a word index (``word``) and a single-bit mask (``bits``)."""
    valid_df = df.where(col(key).isNotNull())
    return valid_df.select(
        *keep_cols, _word_index(key).alias("word"), _bit_mask(key).alias("bits")
    )


def unpack_id(word: Column | str, bit_index: Column) -> Column:
    return shiftleft(word, _WORD_SHIFT) + bit_index


def aggregate_by_period(
    df: DataFrame, periods: Column, id_cols: Mapping[str, str], **sums: Column
) -> DataFrame:
    """Compute partial aggregates in one scan that add up to exact distinct counts and sums.

    ``id_cols`` maps each distinct count (at least one) to its id column, and ``sums`` maps each sum
    to its input. ``periods`` is the array of possibly overlapping periods containing a
    ``folder_date``. Rows are exploded by period only after the last shuffle, when each word has at
    most one row per day. Each output row has its ``period`` and latest input ``folder_date``.
    """
    key_index = col("key_no")
    ids = posexplode(array(*id_cols.values())).alias("key_no", "counted_id")
    # Aggregate sums with the first id column only. Rows missing that id fall under a null word.
    daily_sums = (
        F.sum(when(key_index == 0, value)).alias(name) for name, value in sums.items()
    )
    count = bit_count(bit_or("bits"))
    daily_df = (
        df.select("*", ids)
        .groupBy(key_index, _word_index("counted_id").alias("word"), "folder_date")
        .agg(bit_or(_bit_mask("counted_id")).alias("bits"), *daily_sums)
    )
    # Sparse ids rarely share a word, so size the shuffle for one word per id.
    tasks = estimate_task_count(df.sparkSession, df.count() * len(id_cols))
    return (
        partition(daily_df, ["key_no", "word"], tasks)
        .withColumn("period", explode(periods))
        .groupBy(key_index, "word", "period")
        .agg(
            F.max("folder_date").alias("folder_date"),
            *(
                when(key_index == i, count).alias(name)
                for i, name in enumerate(id_cols)
            ),
            *(F.sum(name).alias(name) for name in sums),
        )
        .drop("key_no", "word")
    )


def _word_index(key: str) -> Column:
    return shiftright(key, _WORD_SHIFT)


def _bit_mask(key: str) -> Column:
    bit_index = pmod(key, lit(WORD_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

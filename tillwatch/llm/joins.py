"""Skew-aware joins on keys that documents share, such as content, fingerprint or source."""

from pyspark.sql import DataFrame

from tillwatch.operators.skew import HotKeys, find_hot_keys, salted_join

# A corpus has far fewer rows than an event history, so salting pays off at a much lower threshold.
MIN_HOT_DOCUMENTS = 500


def find_hot_document_keys(df: DataFrame, join_key: str) -> HotKeys:
    return find_hot_keys(df, [join_key], MIN_HOT_DOCUMENTS)


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join a materialized DataFrame to a lookup table with one row per key, salting hot keys."""
    return salted_join(
        df, lookup_df, [join_key], how, find_hot_document_keys(df, join_key)
    )

"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return coalesce(named(name).cast("string"), lit(""))


def valid_utf8_text(name: str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(name))


def cast_id(name: str) -> Column:
    return named(name).cast("bigint")


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(
        cast_id(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a struct named ``row``; unpack it with ``select("row.*")``."""
    return struct(*map(named, docs.columns)).alias("row")


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def leading_bits(value: Column | str, num_bits: Column | int) -> Column:
    """Return the top ``num_bits`` (0 to 62) bits of a 64-bit hash as an integer."""
    non_negative = shiftrightunsigned(value, 1)
    return call_function("shiftrightunsigned", non_negative, lit(63) - num_bits)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]

"""Monetary types and the sum and ratio helpers shared by reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide

AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_SUM_TYPE = "decimal(28,2)"


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return zero_if_null(F.sum(value))


def amount_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0.00 if there are none."""
    return sum_or_zero(amount).cast(AMOUNT_SUM_TYPE)


def percent(numerator: Column, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or 0.0 if an input is null or the denominator is zero."""
    return zero_if_null(try_divide(100.0 * numerator, denominator))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero, avoiding the precision loss of double division."""
    return call_function("div", dividend, lit(divisor))

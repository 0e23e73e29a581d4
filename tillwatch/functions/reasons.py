"""Tagging rules and text normalization for alert reasons."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    lower,
    regexp_replace,
    size,
    sort_array,
    translate,
    trim,
    when,
)

from tillwatch.functions.draws import DeterministicRandom

# The reasons that the tagging rules write into alerts.
HIGH_AMOUNT = "Monto alto (> $500.00)"
MANY_ITEMS = "Cantidad inusual de ítems"
SUSPICIOUS_PATTERN = "Patrón sospechoso"

# Rule thresholds, and the probability that an order matching a rule is also tagged as suspicious.
AMOUNT_LIMIT = 500
ITEM_LIMIT = 8
SUSPICIOUS_PROBABILITY = 0.35


def rule_reasons(total: Column, item_count: Column) -> Column:
    """Return the reasons for the matching amount and item-count rules. Nulls never match."""
    high_amount = when(total > AMOUNT_LIMIT, HIGH_AMOUNT)
    many_items = when(item_count >= ITEM_LIMIT, MANY_ITEMS)
    return array_compact(array(high_amount, many_items))


def tagged_reasons(
    total: Column, item_count: Column, rng: DeterministicRandom
) -> Column:
    """Return the matching rule reasons, optionally followed by ``SUSPICIOUS_PATTERN``.

    This fallback reason is always appended if no rule matches, and at random otherwise.
    """
    reasons = rule_reasons(total, item_count)
    is_suspicious = (size(reasons) == 0) | rng.chance(
        "suspicious", SUSPICIOUS_PROBABILITY
    )
    return when(is_suspicious, array_append(reasons, SUSPICIOUS_PATTERN)).otherwise(
        reasons
    )


def sorted_distinct_reasons(reasons: Column | str) -> Column:
    """Return the distinct non-null reasons in an array, sorted in UTF-8 byte order."""
    return sort_array(array_distinct(array_compact(reasons)))


def normalize_reason(reason: Column | str) -> Column:
    """Lowercase a reason, strip Spanish accents and extra whitespace, and mask numbers as ``#``."""
    text = regexp_replace(lower(reason), r"[\x{0300}-\x{036F}]", "")
    text = translate(text, "áéíóúüñ", "aeiouun")
    text = regexp_replace(text, "[0-9]+", "#")
    return trim(regexp_replace(text, r"[ \t\r\n\xA0]+", " "))

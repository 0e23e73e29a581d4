"""Lenient parsing of numeric settings, so scheduled runs use defaults for malformed values."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation


def parse_int(value: object, default: int, bits: int = 64) -> int:
    """Parse a signed ``bits``-bit integer, returning ``default`` if invalid or out of range."""
    if not re.fullmatch(r"[+-]?[0-9]{1,30}", str(value)):
        return default
    parsed = int(str(value))
    return parsed if -(2 ** (bits - 1)) <= parsed < 2 ** (bits - 1) else default


def parse_rate(value: object, default: float) -> float:
    """Parse a rate, clamped to [0, 1] and rounded to four decimals; use ``default`` if invalid."""
    try:
        rate = min(max(Decimal(str(value)), Decimal(0)), Decimal(1))
    except InvalidOperation:
        return default
    return float(rate.quantize(Decimal("0.0001"), ROUND_HALF_UP))

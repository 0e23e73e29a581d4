"""Test column expressions for time arrays, partition paths, alert reasons and seeded randomness."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, timestamp_micros

from tests.builders import table, time_array
from tillwatch.functions import layout, reasons, times
from tillwatch.functions.draws import DeterministicRandom
from tillwatch.jobs.settings import parse_rate, parse_int

DECODE_CASES = [
    (None, None),
    ([], None),
    ([2026, 4, 24, 10, 11], None),
    ([2026, 4, 24, 10, 11, 12], "2026-04-24 10:11:12"),
    ([2026, 4, 24, 10, 11, 12, None], "2026-04-24 10:11:12"),
    ([2026, 4, 24, 10, 11, 12, 123456789], "2026-04-24 10:11:12.123457"),
    ([2026, 4, 24, 10, 11, 12, 499], "2026-04-24 10:11:12"),
    ([2026, 4, 24, 10, 11, 12, 500], "2026-04-24 10:11:12.000001"),
    ([2026, 4, 24, 10, 11, 12, 1000, 9], "2026-04-24 10:11:12.000001"),
    ([2026, 4, 24, 23, 59, 59, 999999999], "2026-04-25 00:00:00"),
    ([2026, 4, 24, 10, 11, 60, 0], "2026-04-24 10:12:00"),
    ([2026, 4, 24, 10, 11, 60, 5000], None),
    ([2026, 4, 24, 10, 11, -1, 0], None),
    ([2026, 4, 24, 10, 60, 0, 0], None),
    ([2026, 4, 24, 24, 0, 0, 0], None),
    ([2026, 13, 24, 10, 11, 12, 0], None),
    ([2026, 4, 0, 10, 11, 12, 0], None),
    ([2026, 2, 29, 0, 0, 0, 0], None),
    ([2028, 2, 29, 0, 0, 0, 0], "2028-02-29 00:00:00"),
    ([2026, None, 24, 10, 11, 12, 0], None),
    ([2026, 3, 8, 2, 30, 0, 0], "2026-03-08 02:30:00"),
    ([1900, 1, 1, 0, 0, 0, 1500], "1900-01-01 00:00:00.000002"),
    ([2**31 - 1] * 7, None),
    ([-(2**31)] * 7, None),
    ([2**31 - 1, 1, 1, 0, 0, 0, 0], None),
    ([999_999, 1, 1, 0, 0, 0, 0], None),
]


@pytest.mark.parametrize("ansi", [True, False])
def test_time_arrays_decode_without_errors(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases_df = table(spark, "parts expected", DECODE_CASES).repartition(2)
    for row in cases_df.withColumn("time", times.decode_time_array("parts")).collect():
        assert (row.time and str(row.time)) == row.expected, row.parts


def test_dst_gap_shifts_forward_and_overlap_uses_first_occurrence(spark):
    local_times_df = table(
        spark, "parts", [([2026, 3, 8, 2, 30, 0],), ([2025, 11, 2, 1, 30, 0],)]
    )
    decoded = local_times_df.select(
        times.decode_time_array("parts", "America/New_York")
    ).collect()
    assert [str(time) for (time,) in decoded] == [
        "2026-03-08 07:30:00",
        "2025-11-02 05:30:00",
    ]


def test_time_array_encoding_round_trips_exactly(spark):
    micros = DeterministicRandom(1, "id").integer("time", -2 * 10**15, 4 * 10**15)
    encoded_df = spark.range(2000).select(timestamp_micros(micros).alias("time"))
    encoded_df = encoded_df.withColumn("parts", times.encode_time_array("time"))
    for row in encoded_df.withColumn(
        "again", times.decode_time_array("parts")
    ).collect():
        assert (row.parts, row.again) == (time_array(row.time), row.time)


def test_parses_prefix_date_and_hidden_flag_from_path(spark):
    day = datetime.date(2026, 3, 8)
    expected = [
        ("orders/year=2026/month=03/day=08/a.json", "orders", day, False),
        ("orders-bulk/year=2026/month=03/day=08/_SUCCESS", "orders-bulk", day, True),
        ("orders/year=2026/month=02/day=30/.a.json", "orders", None, True),
        ("_old/a.json", "_old", None, False),
    ]
    parsers = (layout.prefix_of_path, layout.date_of_path, layout.is_hidden)
    parsed_df = table(spark, "path", expected).select(
        "path", *(parse("path") for parse in parsers)
    )
    assert parsed_df.collect() == expected


def test_amount_threshold_is_exclusive_and_item_threshold_is_inclusive(spark):
    high_amount = reasons.HIGH_AMOUNT
    many_items = reasons.MANY_ITEMS
    cases = [
        (Decimal("500.00"), 7, []),
        (Decimal("500.01"), 7, [high_amount]),
        (Decimal("500.01"), 8, [high_amount, many_items]),
        (None, 8, [many_items]),
        (None, None, []),
    ]
    reasons_col = reasons.rule_reasons(col("total"), col("items"))
    assert (
        table(spark, "total items", cases).select("*", reasons_col).collect() == cases
    )


def test_normalizes_reason_case_accents_numbers_and_whitespace(spark):
    cases = [
        (" SEÑAL  Débil\n", "senal debil"),
        ("Regla 12: 3.5 veces", "regla #: #.# veces"),
        ("Ça va", "ça va"),
    ]
    normalized_df = table(spark, "text", cases).select(
        "*", reasons.normalize_reason("text")
    )
    assert normalized_df.collect() == cases


def test_random_values_depend_on_seed_and_purpose_but_not_partitioning(spark):
    def sample_uniform(seed, purpose, num_partitions):
        ids_df = spark.range(0, 50, 1, num_partitions)
        return ids_df.select(DeterministicRandom(seed, "id").uniform(purpose)).collect()

    baseline = sample_uniform(1, "a", 1)
    assert baseline == sample_uniform(1, "a", 4)
    assert baseline != sample_uniform(2, "a", 1)
    assert baseline != sample_uniform(1, "b", 1)


@pytest.mark.parametrize(
    "setting, expected",
    [
        ("25", 25),
        ("+3", 3),
        (-1, -1),
        ("2.0", 10),
        (" 4", 10),
        ("", 10),
        (None, 10),
        (2**31, 10),
    ],
)
def test_parses_integer_settings(setting, expected):
    assert parse_int(setting, 10, bits=32) == expected


@pytest.mark.parametrize(
    "setting, expected",
    [
        ("0.12345", 0.1235),
        ("7", 1.0),
        ("-1", 0.0),
        ("often", 0.05),
        ("NaN", 0.05),
        (None, 0.05),
    ],
)
def test_parses_rate_settings(setting, expected):
    assert parse_rate(setting, 0.05) == expected

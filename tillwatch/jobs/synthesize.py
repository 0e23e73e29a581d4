"""Generate synthetic order and alert histories of any size for load testing the report."""

import datetime
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    timestamp_micros,
    unix_date,
    when,
)

from tillwatch.events import ALERTS, ORDERS, filter_with_event_time
from tillwatch.functions.amounts import AMOUNT_TYPE
from tillwatch.functions.draws import DEFAULT_SEED, DeterministicRandom
from tillwatch.functions.layout import CHUNK_SIZE
from tillwatch.functions.reasons import tagged_reasons
from tillwatch.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    encode_time_array,
    truncate_to_period,
    add_seconds,
    utc_date,
)
from tillwatch.jobs.settings import parse_rate, parse_int
from tillwatch.operators.skew import NO_HOT_KEYS
from tillwatch.plans.orders import mark_alerted
from tillwatch.sinks.folders import write_bulk_history
from tillwatch.sources.folders import read_events
from tillwatch.sources.tables import load_orders
from tillwatch.storage import scratch_path

ALERT_RATE = 0.05

# Value distributions for the synthetic data. All ranges are inclusive.
TOTAL_CENTS_RANGE = (15_00, 300_00)
HIGH_SPEND_PROBABILITY = 0.20
HIGH_SPEND_CENTS_RANGE = (0, 1000_00)
BASKET_SIZE_DISTRIBUTION = {(1, 3): 0.70, (4, 8): 0.25, (9, 20): 0.05}
ORDER_STORAGE_DELAY_SECONDS = (0, 299)
DETECTION_DELAY_SECONDS = (0, 599)
ALERT_STORAGE_DELAY_SECONDS = (0, 59)

ORDERS_PER_TASK = 5_000_000

# Sampling key: order rows that match on these columns are the same alert candidate.
CANDIDATE_COLUMNS = ("order_id", "user_id", "total", "item_count", "created")


@dataclass(frozen=True)
class HistoryShape:
    """Generator configuration. The same configuration always produces the same events.

    Counts are clamped to a minimum of 1. The rate is clamped to [0, 1] and rounded to four
    decimal places.
    """

    orders_count: int = 10_000
    user_count: int = 100
    alert_rate: float = ALERT_RATE
    seed: int = DEFAULT_SEED
    base_date: datetime.date = field(default_factory=datetime.date.today)
    days_span: int = 30
    chunk_size: int = CHUNK_SIZE

    def __post_init__(self) -> None:
        for name in ("orders_count", "user_count", "days_span", "chunk_size"):
            object.__setattr__(self, name, max(1, getattr(self, name)))
        object.__setattr__(self, "alert_rate", parse_rate(self.alert_rate, ALERT_RATE))

    @classmethod
    def from_settings(
        cls,
        orders_count: object = None,
        user_count: object = None,
        alert_rate: object = None,
        seed: object = None,
        base_date: object = None,
        days_span: object = None,
        chunk_size: object = None,
    ) -> "HistoryShape":
        """Build a configuration from string settings.

        Missing or invalid numbers fall back to their defaults, but an invalid date raises an error.
        """
        date_str = str(datetime.date.today() if base_date is None else base_date)
        return cls(
            orders_count=parse_int(orders_count, cls.orders_count),
            user_count=parse_int(user_count, cls.user_count),
            alert_rate=parse_rate(alert_rate, cls.alert_rate),
            seed=parse_int(seed, cls.seed),
            base_date=datetime.date.fromisoformat(date_str),
            days_span=parse_int(days_span, cls.days_span, bits=32),
            chunk_size=parse_int(chunk_size, cls.chunk_size, bits=32),
        )


class SyntheticHistory(NamedTuple):
    orders_path: str
    alerts_path: str
    order_count: int
    alert_count: int


def synthesize_orders(spark: SparkSession, config: HistoryShape) -> DataFrame:
    """Generate orders with ids from 1, uniformly distributed over the days up to ``base_date``."""
    rng = DeterministicRandom(config.seed, "order_id")
    epoch_day = unix_date(lit(config.base_date)) - rng.integer(
        "day", 0, config.days_span - 1
    )
    micros_per_day = DAY * MICROS_PER_SECOND
    epoch_micros = epoch_day * micros_per_day + rng.integer(
        "time", 0, micros_per_day - 1
    )
    extra_cents = when(
        rng.chance("splurge", HIGH_SPEND_PROBABILITY),
        rng.integer("extra", *HIGH_SPEND_CENTS_RANGE),
    )
    total_cents = rng.integer("total", *TOTAL_CENTS_RANGE) + extra_cents.otherwise(0)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, config.orders_count // ORDERS_PER_TASK
    )
    order_ids = spark.range(
        1, config.orders_count + 1, numPartitions=num_partitions
    ).toDF("order_id")
    return order_ids.withColumns(
        {
            "user_id": rng.integer("user", 1, config.user_count),
            "event_type": lit(ORDERS.event_type),
            "total": (total_cents * expr("0.01")).cast(AMOUNT_TYPE),
            "item_count": _sample_basket_size(rng),
            "created": timestamp_micros(epoch_micros),
        }
    ).withColumns(
        {
            "stored_at": _compute_stored_at(
                "created", rng.integer("stored", *ORDER_STORAGE_DELAY_SECONDS)
            ),
            "created_at": encode_time_array("created"),
            "folder_date": utc_date("created"),
        }
    )


def derive_alerts(
    orders: DataFrame, alert_rate: float = ALERT_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate alerts for a deterministic sample of orders, keeping ``item_count`` and ``created``.

    An alert uses its order's date partition, even if it is detected after midnight.
    """
    rng = DeterministicRandom(seed, *CANDIDATE_COLUMNS)
    detection_delay = rng.integer("detect", *DETECTION_DELAY_SECONDS)
    storage_delay = rng.integer("alert stored", *ALERT_STORAGE_DELAY_SECONDS)
    return (
        orders.select(*CANDIDATE_COLUMNS)
        .where(rng.chance("alert", alert_rate))
        .withColumn("detected", add_seconds("created", detection_delay))
        .withColumns(
            {
                "event_type": lit(ALERTS.event_type),
                "stored_at": _compute_stored_at("detected", storage_delay),
                "razones": tagged_reasons(col("total"), col("item_count"), rng),
                "detected_at": encode_time_array("detected"),
                "folder_date": utc_date("created"),
            }
        )
    )


def synthesize_history(
    spark: SparkSession, output_path: str, config: HistoryShape
) -> SyntheticHistory:
    """Overwrite ``orders-bulk`` and ``alerts-bulk`` under ``output_path`` and print row counts."""
    orders = synthesize_orders(spark, config)
    events = {
        ORDERS: orders,
        ALERTS: derive_alerts(orders, config.alert_rate, config.seed),
    }
    paths = write_bulk_history(spark, events, output_path, config.chunk_size)
    alert_count = spark.read.text(paths[ALERTS]).count()
    print(f"Wrote {config.orders_count} orders to {paths[ORDERS]}")
    print(f"Wrote {alert_count} alerts to {paths[ALERTS]}")
    return SyntheticHistory(
        paths[ORDERS], paths[ALERTS], config.orders_count, alert_count
    )


def tag_orders(orders: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Tag each order with ``razones``. Rows with the same order id use the same random value."""
    reasons = tagged_reasons(
        col("total"), col("item_count"), DeterministicRandom(seed, "order_id")
    )
    return orders.select("order_id", "total", "item_count", reasons.alias("razones"))


def sample_alerts(
    orders: DataFrame, alert_rate: float = ALERT_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate alerts for a sample of deduplicated real orders, using the JSON field names."""
    valid_orders = filter_with_event_time(orders, "created").where(
        col("order_id").isNotNull()
    )
    candidates = valid_orders.select(*CANDIDATE_COLUMNS).distinct()
    return derive_alerts(candidates, alert_rate, seed).select(
        col("order_id").alias("orderId"),
        col("user_id").alias("userId"),
        "total",
        col("item_count").alias("itemCount"),
        col("created").alias("createdAt"),
        col("event_type").alias("eventType"),
        col("detected").alias("detectedAt"),
        col("stored_at").alias("storedAt"),
        "razones",
        "folder_date",
    )


def _sample_basket_size(rng: DeterministicRandom) -> Column:
    uniform_sample = rng.uniform("basket")
    sizes, cumulative_probability = [], 0.0
    for (min_items, max_items), probability in BASKET_SIZE_DISTRIBUTION.items():
        sizes.append(
            when(
                uniform_sample >= cumulative_probability,
                rng.integer("items", min_items, max_items),
            )
        )
        cumulative_probability += probability
    return greatest(*sizes).cast("int")


def _compute_stored_at(timestamp_column: str, delay_seconds: Column) -> Column:
    return truncate_to_period(add_seconds(timestamp_column, delay_seconds), 1)


def synthesize_bulk_history(
    spark: SparkSession,
    data_dir: str,
    base_date: datetime.date = datetime.date(2026, 4, 24),
) -> DataFrame:
    """Write a synthetic history with as many orders as the real one, and read its orders back."""
    config = HistoryShape(
        orders_count=load_orders(spark, data_dir).count(), base_date=base_date
    )
    history = synthesize_history(spark, scratch_path(spark, "synthetic"), config)
    orders = read_events(spark, ORDERS, history.orders_path)
    alerts = read_events(spark, ALERTS, history.alerts_path)
    orders_with_flag = mark_alerted(orders, alerts, NO_HOT_KEYS).select(
        *ORDERS.decoded_fields(), "alerted"
    )
    return orders_with_flag.select(
        "orderId",
        "eventType",
        "userId",
        "createdAt",
        "storedAt",
        "total",
        "itemCount",
        "alerted",
    )


def tag_order_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders and tag each with alert reasons based on its total and item count."""
    return tag_orders(load_orders(spark, data_dir))


def sample_alerts_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts with detection times and reasons for a deterministic 5% sample of orders."""
    return sample_alerts(load_orders(spark, data_dir))

"""Forecast one week of hourly order volume from the preceding weeks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    reverse,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tillwatch.functions.amounts import zero_if_null, sum_or_zero
from tillwatch.functions.times import DAY, HOUR, utc_date, utc_hour
from tillwatch.sources.tables import load_orders
from tillwatch.storage import materialize

HORIZON_DAYS = 7
# Half-life of the exponential decay that weights each day's contribution to the level.
HALF_LIFE_WEEKS = 3.0
# Daily counts are clipped to within this fraction of their weekday's median.
MAX_DEVIATION = 0.25
# Prior strength: a weekday's hourly profile outweighs the pooled profile above this many orders.
SHAPE_PRIOR_ORDERS = 20_000


def count_hourly_orders(orders: DataFrame) -> DataFrame:
    """Count order rows per hour from the first date partition to the last, filling gaps with 0.

    Only rows created on their partition date are counted, which excludes bad timestamps. ``age``
    is the number of days before the latest partition.
    """
    date_matches = utc_date("created") == col("folder_date")
    counts = materialize(
        orders.groupBy(
            "folder_date", when(date_matches, utc_hour("created")).alias("hour")
        ).count()
    )
    date_spine = reverse(sequence(F.min("folder_date"), F.max("folder_date")))
    return (
        counts.agg(date_spine.alias("days"))
        .select(posexplode("days").alias("age", "folder_date"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(counts, ["folder_date", "hour"], "left")
        .select("folder_date", "hour", "age", zero_if_null("count").alias("rows"))
    )


def fit_weekly_profile(
    training: DataFrame, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Estimate orders per weekday and hour as the weekday's level times the hour's share.

    The level is an exponentially weighted mean over all weeks. Daily counts are first clipped to
    a band around the median to limit the effect of holidays, sales and outages.
    """
    median = F.median("day_rows").over(Window.partitionBy("weekday", "hour"))
    lower, upper = (median * (1 + sign * MAX_DEVIATION) for sign in (-1, 1))
    weight = F.pow(0.5, col("age") / (7 * half_life_weeks))
    profile = (
        training.withColumn("weekday", weekday("folder_date"))
        .withColumn("day_rows", F.sum("rows").over(Window.partitionBy("folder_date")))
        .withColumn("clipped", least(greatest("day_rows", lower), upper))
        .groupBy("weekday", "hour")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("day_rows").alias("day_rows"),
            try_divide(F.sum(weight * col("clipped")), F.sum(weight)).alias("level"),
        )
    )
    hour_window = Window.partitionBy("hour")
    pooled_share = try_divide(
        F.sum("rows").over(hour_window), F.sum("day_rows").over(hour_window)
    )
    share = (col("rows") + pooled_share * SHAPE_PRIOR_ORDERS) / (
        col("day_rows") + SHAPE_PRIOR_ORDERS
    )
    return profile.select("weekday", "hour", (col("level") * share).alias("forecast"))


def forecast_last_week(
    orders: DataFrame, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Forecast the last seven days from earlier data, alongside actuals and a flat ``baseline``."""
    hourly_counts = materialize(count_hourly_orders(orders))
    is_held_out = col("age") < HORIZON_DAYS
    training = hourly_counts.where(~is_held_out)
    # Generate a full week even if the history is shorter.
    held_out_week = (
        hourly_counts.where(col("age") == 0)
        .withColumn("age", explode(sequence(lit(0), lit(HORIZON_DAYS - 1))))
        .select(date_sub("folder_date", "age").alias("folder_date"), "hour")
        .unionByName(hourly_counts.where(is_held_out), allowMissingColumns=True)
        .groupBy("folder_date", "hour")
        .agg(sum_or_zero("rows").alias("actual_rows"))
        .withColumn("weekday", weekday("folder_date"))
        .withColumn("baseline", zero_if_null(training.agg(avg("rows")).scalar()))
    )
    epoch_seconds = unix_date("folder_date").cast("bigint") * DAY + col("hour") * HOUR
    return held_out_week.join(
        fit_weekly_profile(training, half_life_weeks), ["weekday", "hour"], "left"
    ).select(
        timestamp_seconds(epoch_seconds).alias("hour_start"),
        "actual_rows",
        "baseline",
        coalesce("forecast", "baseline").alias("forecast"),
    )


def hourly_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly order volume for capacity planning and outage detection."""
    return forecast_last_week(load_orders(spark, data_dir))

"""Distribution drift of order totals against a first-week baseline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, least, lit, ln

from tillwatch.functions.amounts import integer_divide
from tillwatch.functions.times import week_start
from tillwatch.operators.sequences import Sequences, group_sum, running_sum
from tillwatch.operators.stacking import union_by_name
from tillwatch.sources.tables import load_orders
from tillwatch.storage import materialize

NUM_BINS = 10


def measure_drift(orders: DataFrame) -> DataFrame:
    """Compute two exact drift metrics for each week, using the first week as the baseline.

    ``stability_index`` is the population stability index (PSI) over the first week's deciles, and
    ``max_cdf_gap`` is the Kolmogorov-Smirnov statistic.
    """
    totals = orders.select(
        week_start("folder_date").alias("week_start"), "total"
    ).dropna()
    counts = materialize(
        totals.groupBy("week_start", "total").agg(count("*").alias("own"))
    )
    weeks = sorted(
        row.week_start for row in counts.select("week_start").distinct().collect()
    )
    weeks_array = lit(weeks).cast("array<date>")
    baseline = counts.where(col("week_start") == get(weeks_array, 0)).select(
        explode(weeks_array).alias("week_start"), "total", col("own").alias("base")
    )
    aligned_counts = (
        union_by_name(counts, baseline)
        .groupBy("week_start", "total")
        .agg(F.sum("own").alias("own"), F.sum("base").alias("base"))
        .fillna({"own": 0, "base": 0})
    )
    cumulative_counts = Sequences.of(aligned_counts, ["week_start"], ["total"]).measure(
        own_up_to=running_sum("own"),
        base_up_to=running_sum("base"),
        row_count=group_sum("own"),
        base_count=group_sum("base"),
    )
    # A total exceeds the k-th decile if and only if at least k/10 of the baseline is below it.
    baseline_rows_below = col("base_up_to") - col("base")
    deciles_below = integer_divide(baseline_rows_below * NUM_BINS, col("base_count"))
    cdf_gap = col("own_up_to") / col("row_count") - col("base_up_to") / col(
        "base_count"
    )
    week_keys = ["week_start", "row_count", "base_count"]
    bins = cumulative_counts.rows.groupBy(
        *week_keys, least(deciles_below, lit(NUM_BINS - 1))
    ).agg(
        _psi_term(F.sum("own"), F.sum("base")).alias("term"),
        F.max(F.abs(cdf_gap)).alias("gap"),
    )
    empty_bins_psi = (NUM_BINS - count("*")) * _psi_term(lit(0), lit(0))
    psi = (F.sum("term") + empty_bins_psi).alias("stability_index")
    return (
        bins.groupBy(*week_keys)
        .agg(psi, F.max("gap").alias("max_cdf_gap"))
        .drop("base_count")
    )


def _psi_term(current_count: Column, baseline_count: Column) -> Column:
    """Return one bin's PSI contribution, with additive smoothing of 0.5 to avoid zero shares."""
    current_share = (current_count + 0.5) / (col("row_count") + NUM_BINS / 2)
    baseline_share = (baseline_count + 0.5) / (col("base_count") + NUM_BINS / 2)
    return (current_share - baseline_share) * ln(current_share / baseline_share)


def order_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly drift in the distribution of order totals relative to the first week."""
    return measure_drift(load_orders(spark, data_dir))

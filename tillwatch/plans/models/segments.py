"""Segment users by purchasing behaviour using k-means."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    ln,
    stddev_pop,
    struct,
)

from tillwatch.events import filter_with_event_time
from tillwatch.functions.draws import DEFAULT_SEED
from tillwatch.functions.times import utc_hour
from tillwatch.sources.tables import load_orders
from tillwatch.storage import materialize

NUM_SEGMENTS = 4
NIGHT_END_HOUR = 6
# K-means converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 200

USERS_PER_TASK = 40_000
MAX_TASKS = 20_000


def build_buyer_features(orders: DataFrame) -> DataFrame:
    """Compute each user's order count, mean total, mean item count and share of night orders."""
    row_count = count("*")
    return (
        filter_with_event_time(orders, "created")
        .where(
            col("user_id").isNotNull() & (col("total") > 0) & (col("item_count") > 0)
        )
        .groupBy("user_id")
        .agg(
            row_count.alias("order_rows"),
            (F.sum("total").cast("double") / row_count).alias("mean_total"),
            (F.sum("item_count") / row_count).alias("mean_items"),
            (count_if(utc_hour("created") < NIGHT_END_HOUR) / row_count).alias(
                "night_share"
            ),
        )
    )


def segment_users(
    orders: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster buyers on standardized features, numbering segments in order of minimum user id."""
    buyers = materialize(build_buyer_features(orders))
    buyer_count, scaled_features = _standardize_features(buyers)
    if buyer_count == 0:
        return buyers.withColumn("segment", lit(0))
    vectors = buyers.withColumn("features", array_to_vector(scaled_features))
    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    partitioned = vectors.repartition(
        min(buyer_count // USERS_PER_TASK + 1, MAX_TASKS), "user_id"
    )
    # The block solver fails if there are fewer distinct points than segments.
    k_means = KMeans(
        k=num_segments, seed=seed, tol=TOLERANCE, maxIter=MAX_ITERATIONS, solver="row"
    )
    model = k_means.fit(partitioned.sortWithinPartitions("user_id"))
    if model.summary.numIter >= MAX_ITERATIONS:
        warnings.warn(
            f"k-means did not settle within {MAX_ITERATIONS} iterations", stacklevel=2
        )
    clustered = model.transform(vectors)
    min_user_ids = (
        clustered.groupBy("prediction").agg(F.min("user_id").alias("founder")).collect()
    )
    sorted_clusters = [
        row.prediction for row in sorted(min_user_ids, key=lambda row: row.founder)
    ]
    segment = array_position(lit(sorted_clusters), col("prediction")) - 1
    return clustered.select(*buyers.columns, segment.cast("int").alias("segment"))


def _standardize_features(buyers: DataFrame) -> tuple[int, Column]:
    """Return the buyer count and an array of features scaled to zero mean and unit variance."""
    features = [
        ln("order_rows"),
        ln("mean_total"),
        ln("mean_items"),
        col("night_share"),
    ]
    stats = [struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features]
    buyer_count, *stats = buyers.agg(count("*"), *stats).first()
    scaled = [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    ]
    return buyer_count, array(*scaled)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four behavioural segments so alert limits can be evaluated per segment."""
    return segment_users(load_orders(spark, data_dir))

"""Predict which orders will trigger an alert using logistic regression on binned features."""

import itertools
import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    datediff,
    exp,
    get,
    lit,
    sequence,
    transform,
    when,
)

from tillwatch.functions.times import utc_hour
from tillwatch.operators.skew import NO_HOT_KEYS, salted_join
from tillwatch.plans.orders import mark_alerted
from tillwatch.plans.users.links import PRIOR_ALERTS, PRIOR_ORDERS
from tillwatch.sources.tables import load_histories
from tillwatch.storage import materialize

HELD_OUT_DAYS = 14
REGULARIZATION = 1e-3

# Bin edges per feature, each the inclusive lower bound of a bin. Nulls get a separate bin.
BAND_EDGES = {
    "total": (0.01, 10, 25, 50, 100, 200, 300, 400, 500.01, 750, 1000, 2500),
    "item_count": (1, 2, 4, 6, 8, 12, 20),
    "hour": (3, 6, 9, 12, 15, 18, 21),
    "past_alert_rate": (0.02, 0.035, 0.05, 0.075, 0.1, 0.15, 0.25),
}
*_FIRST_SLOTS, _SLOT_COUNT = itertools.accumulate(
    (len(edges) + 2 for edges in BAND_EDGES.values()), initial=0
)


@dataclass(frozen=True)
class AlertModel:
    """Logistic model of alert log-odds, with an intercept and one weight per feature bin."""

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, training: DataFrame) -> "AlertModel":
        """Fit the model on rows from ``build_order_features``.

        Orders in the same bins have identical feature vectors, so one pass aggregates them into
        a few thousand weighted rows. The solver iterates over only those, in a deterministic order.
        """
        weighted_rows = training.groupBy(array(*_feature_indices()).alias("slots")).agg(
            count("*").alias("weight"),
            (count_if("alerted") / count("*")).alias("label"),
        )
        weighted_rows = materialize(
            weighted_rows.repartition(1).sortWithinPartitions("slots")
        )
        if weighted_rows.isEmpty():
            return cls(
                math.log(PRIOR_ALERTS / (PRIOR_ORDERS - PRIOR_ALERTS)),
                (0.0,) * _SLOT_COUNT,
            )
        one_hot = transform(
            sequence(lit(0), lit(_SLOT_COUNT - 1)),
            lambda index: array_contains("slots", index).cast("double"),
        )
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=REGULARIZATION
        )
        model = regression.fit(
            weighted_rows.withColumn("features", array_to_vector(one_hot))
        )
        return cls(model.intercept, tuple(model.coefficients.toArray().tolist()))

    def probability(self) -> Column:
        """Return the predicted alert probability for a ``build_order_features`` row."""
        weights = lit(list(self.weights))
        log_odds = sum(
            (get(weights, index) for index in _feature_indices()), lit(self.intercept)
        )
        return 1 / (1 + exp(-log_odds))


def build_order_features(
    orders: DataFrame, alerts: DataFrame, held_out_days: int
) -> DataFrame:
    """Build one row per order with its features, ``alerted`` label and ``held_out`` flag.

    To prevent label leakage, the past alert rate uses only earlier days and no held-out orders.
    """
    max_date = orders.agg(F.max("folder_date")).scalar()
    deduped_orders = (
        orders.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            *(F.max(name).alias(name) for name in ("user_id", "total", "item_count")),
            F.min("folder_date").alias("folder_date"),
            utc_hour(F.min("created")).alias("hour"),
        )
        .withColumn("held_out", datediff(max_date, "folder_date") < held_out_days)
    )
    labelled = materialize(mark_alerted(deduped_orders, alerts, NO_HOT_KEYS))
    user_day_key = ["user_id", "folder_date"]
    is_training = ~col("held_out")
    is_training_alert = is_training & col("alerted")
    user_window = Window.partitionBy("user_id").orderBy("folder_date")
    history_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    past_orders, past_alerts = (
        F.sum(name).over(history_window) for name in ("orders", "alerts")
    )
    smoothed_rate = (past_alerts + PRIOR_ALERTS) / (past_orders + PRIOR_ORDERS)
    past_alert_rates = (
        labelled.groupBy(*user_day_key)
        .agg(
            count_if(is_training).alias("orders"),
            count_if(is_training_alert).alias("alerts"),
        )
        .select(*user_day_key, smoothed_rate.alias("past_alert_rate"))
    )
    return salted_join(labelled, materialize(past_alert_rates), user_day_key)


def score_recent_orders(
    orders: DataFrame, alerts: DataFrame, held_out_days: int = HELD_OUT_DAYS
) -> DataFrame:
    """Train on all but the last ``held_out_days`` date partitions and score the held-out orders."""
    features = build_order_features(orders, alerts, held_out_days)
    model = AlertModel.fit(features.where(~col("held_out")))
    held_out = features.where("held_out")
    return held_out.select("order_id", "alerted", model.probability().alias("score"))


def _feature_indices() -> list[Column]:
    """Return, for each feature, the index of the row's bin in the weight vector."""
    indices = []
    for (name, edges), offset in zip(BAND_EDGES.items(), _FIRST_SLOTS):
        value = col(name)
        index = when(value.isNull(), offset)
        for bin_id, edge in enumerate(edges, start=1):
            index = index.when(value < edge, offset + bin_id)
        indices.append(index.otherwise(offset + len(edges) + 1))
    return indices


def alert_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the alert propensity model and score orders from the last two weeks."""
    return score_recent_orders(*load_histories(spark, data_dir))

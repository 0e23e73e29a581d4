"""Tests for models and clustering, using holdout accuracy and synthetic data with known results."""

import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import alert, make_alerts_df, time_at, order, order_rows
from tests.comparison import assert_same_rows, run_sql
from tillwatch.plans.models import anomalies, clipping, forecast, propensity, segments
from tillwatch.plans.reasons.texts import cluster_reason_texts
from tillwatch.sources.tables import load_histories, load_orders
from tillwatch.statements import load_statement


def test_propensity_scores_rank_holdout_orders_without_label_leakage(spark, medium_dir):
    orders, alerts = load_histories(spark, medium_dir)
    scored_df = propensity.score_recent_orders(orders, alerts)
    rows = scored_df.collect()
    _, holdout_rows = run_sql(
        f"""SELECT order_id, {load_statement("is_alerted")} FROM order_history AS o
        WHERE order_id IS NOT NULL GROUP BY order_id
        HAVING min(folder_date) > (SELECT max(folder_date) - 14 FROM order_history)""",
        medium_dir,
    )
    assert_same_rows((row[:2] for row in rows), holdout_rows)
    positives, negatives = (
        np.array([r.score for r in rows if r.alerted == y]) for y in (1, 0)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 > 0.7
    assert 0.025 < np.mean([row.score for row in rows]) < 0.1

    masked_df = propensity.score_recent_orders(
        orders, alerts.join(scored_df, "order_id", "anti")
    )
    assert_same_rows(
        masked_df.drop("alerted").collect(), ((r.order_id, r.score) for r in rows)
    )


@pytest.mark.parametrize("earlier", [[], [order(1), order(2, total="900")]])
def test_orders_with_null_features_are_scored_without_usable_training_data(
    spark, earlier
):
    recent = order(9, None, None, None, time_at(days=14), created_at=None)
    orders = order_rows(spark, [*earlier, recent, order(None)])
    (row,) = propensity.score_recent_orders(
        orders, make_alerts_df(spark, [alert(9)])
    ).collect()
    assert row.order_id == 9 and row.alerted and 0 <= row.score < 0.1


def test_forecast_beats_flat_baseline_without_holdout_leakage(spark, medium_dir):
    orders = load_orders(spark, medium_dir)
    rows = sorted(forecast.forecast_last_week(orders).collect())
    start = rows[0].hour_start
    hours = [start + datetime.timedelta(hours=hour) for hour in range(168)]
    assert [row.hour_start for row in rows] == hours
    _, counts = run_sql(
        f"""SELECT date_trunc('hour', created), count(*) FROM ({load_statement("order_rows")})
        WHERE created::DATE = folder_date GROUP BY ALL""",
        medium_dir,
    )
    assert [row.actual_rows for row in rows] == [
        dict(counts).get(hour, 0) for hour in hours
    ]
    forecast_error = sum(abs(row.forecast - row.actual_rows) for row in rows)
    assert forecast_error <= 0.6 * sum(
        abs(row.baseline - row.actual_rows) for row in rows
    )

    inflated_df = orders.union(orders.where(col("folder_date") >= start.date()))
    rerun_df = forecast.forecast_last_week(inflated_df).select(
        "hour_start", "baseline", "forecast"
    )
    assert_same_rows(rerun_df.collect(), ((row.hour_start, *row[2:]) for row in rows))


def test_forecast_level_uses_all_training_weeks_and_weights_recent_weeks_higher(spark):
    def forecast_total(peak_week):
        days = [
            7 * week
            for week in range(12)
            for _ in range(12 if week == peak_week else 10)
        ]
        orders = order_rows(spark, [order(time=time_at(days=day)) for day in days])
        return sum(
            row.forecast for row in forecast.forecast_last_week(orders).collect()
        )

    assert 10.01 < forecast_total(0) < forecast_total(10) < 11


def test_history_shorter_than_a_week_forecasts_a_full_week_of_zeros(spark):
    rows = forecast.forecast_last_week(
        order_rows(spark, [order(), order(created_at=[])])
    ).collect()
    assert len(rows) == 168 and sum(row.actual_rows for row in rows) == 1
    assert {row[2:] for row in rows} == {(0.0, 0.0)}


def test_segments_are_compact_numbered_by_min_user_id_and_deterministic(
    spark, medium_dir
):
    orders = load_orders(spark, medium_dir)
    rows = sorted(segments.segment_users(orders).collect())
    _, expected_features = run_sql(
        f"""SELECT user_id, count(*), avg(total), avg(item_count), avg((hour(created) < 6)::INT)
        FROM ({load_statement("order_rows")})
        WHERE user_id IS NOT NULL AND created IS NOT NULL AND total > 0 AND item_count > 0
        GROUP BY user_id""",
        medium_dir,
    )
    assert_same_rows((row[:-1] for row in rows), expected_features)
    labels = np.array([row.segment for row in rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    features = np.array([[*np.log(row[1:4]), row.night_share] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((features - centroids[labels]) ** 2).sum() <= 0.7 * (features**2).sum()
    assert_same_rows(segments.segment_users(orders.repartition(5)).collect(), rows)


def test_users_with_identical_features_share_one_segment(spark):
    orders = order_rows(
        spark, [order(user_id=1), order(user_id=2), order(user_id=None)]
    )
    assert [row.segment for row in segments.segment_users(orders).collect()] == [0, 0]


def test_injected_anomalies_score_highest_with_expected_main_factor(spark):
    # Twenty users order daily at noon, with a total of 40 for even user IDs and 400 for odd ones.
    normal = [
        order(
            n,
            n % 20,
            "400" if n % 2 else "40",
            2,
            time_at(days=n // 20, minutes=n % 20),
        )
        for n in range(600)
    ]
    outliers = {
        "amount": order(1001, 99, "90000", 2, time_at(days=30)),
        "basket": order(1002, 2, "40", 300, time_at(days=30)),
        "hour": order(1003, 4, "40", 2, time_at(days=30, hours=9)),
        "pace": order(1004, 6, "40", 2, time_at(days=29, minutes=6, seconds=1)),
        "habit": order(1005, 8, "400", 2, time_at(days=30)),
    }
    null_order = order(1006, None, None, None, created_at=None)
    orders = order_rows(
        spark, [*normal, *normal[:9], *outliers.values(), null_order, order(None)]
    )
    rows = sorted(
        anomalies.score_orders(orders).collect(), key=lambda row: -row.anomaly_score
    )
    assert len(rows) == 606
    expected = {factor: event["order_id"] for factor, event in outliers.items()}
    assert {row.main_factor: row.order_id for row in rows[:5]} == expected
    assert {row.order_id for row in rows if row.meets_rule} == {1001, 1002}
    assert [row.anomaly_score for row in rows if row.order_id == 1006] == [0.0]


def test_clipping_keeps_total_at_exactly_three_sigma_and_handles_extreme_values(spark):
    boundary = [order(total="0.10")] * 9 + [order(total="1.10")]
    extreme = [order(item_count=9)] * 11 + [
        order(total="9999999999999999.99", item_count=30)
    ]
    limits = clipping.clip_totals(order_rows(spark, boundary + extreme)).collect()
    assert_same_rows(
        limits, [(1, 10, 10, 0, 0.2, 0.3, 1.1), (8, 12, 11, 1, 10.0, 0.0, 10.0)]
    )


def test_reason_texts_are_clustered_by_similarity(spark):
    # Synthetic reasons with deliberate typos.
    note = "nota " + " ".join(["el cliente llama otra vez al banco y cuelga"] * 40)
    unrelated = [
        " ".join([words] * 12)
        for words in ("tarjeta robada ayer", "otra direccion dada")
    ]
    groups = {
        "senal debil sin regla": [
            "Señal débil, sin regla",
            "SENAL DEBIL  sin regla!",
            "Señl débil, sin regla",
            "Señal dbéil, sin regla",
            "Ｓeñal débil, sin regla",
        ],
        "regla # intentos": ["Regla 2: 27 intentos", "Regla 14: 3.5 intentos"],
        "monto alto #": [
            "Monto alto (> $500.00)",
            "Monto alto (> $500.00) revisado por Ana",
            f"Monto alto (> $500.00) {note}",
        ],
        "monto bajo #": ["Monto bajo (< $5.00)"],
        "duplicado": ["Duplicado", "DUPLICADO", "Duplcado"],
        note: [note, f"{note} pronto", f"{note[:-3]}x{note[-2:]}"],
        **{text: [text] for text in ["a" * 50_000, *unrelated]},
        "ip alta": ["IP alta"],
        "ip alfa": ["IP alfa"],
        "🚩": ["🚩"],
        "": ["", " "],
    }
    alerts = make_alerts_df(
        spark, [alert(razones=[*texts, None]) for texts in groups.values()] * 2
    )
    expected = [
        (text, 2, label, len(texts), 2 * len(texts))
        for label, texts in groups.items()
        for text in texts
    ]
    assert_same_rows(cluster_reason_texts(alerts).collect(), expected)

"""Test sketches and samples against exact results computed from the collected rows."""

import bisect
import datetime
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import START, make_alerts_df, order, order_rows
from tests.comparison import assert_same_rows
from tillwatch.events import ORDERS
from tillwatch.plans.estimates import distinct, distribution
from tillwatch.plans.report.cases import draw_weekly_sample
from tillwatch.sources.tables import load_histories


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def history(spark, data_dir):
    columns = ["order_id", "user_id", "total", "folder_date"]
    return [
        events_df.select(*columns).collect()
        for events_df in load_histories(spark, data_dir)
    ]


def get_week_start(date):
    return date - datetime.timedelta(days=date.weekday())


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(3, 0.05 * exact)


def test_alerted_share(spark, data_dir, history):
    rows = distinct.approx_alerted_share(spark, data_dir).collect()
    weeks = {
        get_week_start(event.folder_date) for events in history for event in events
    }
    assert Counter(row.week_start for row in rows) == Counter([None, *weeks])
    for row in rows:
        orders, alerts = (
            [
                event
                for event in events
                if row.week_start in (None, get_week_start(event.folder_date))
            ]
            for events in history
        )
        assert row.order_rows == len(orders)
        assert is_close(row.alerted_orders, len({event.order_id for event in alerts}))
        assert row.percentage == pytest.approx(100 * row.alerted_orders / len(orders))
    orders, alerts = load_histories(spark, data_dir)
    result_with_duplicates = distinct.estimate_alerted_share(
        orders, alerts.union(alerts).repartition(3)
    )
    assert_same_rows(result_with_duplicates.collect(), rows)


def test_high_cardinality_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    def estimate_distinct(ids_df):
        alerts = ids_df.select(
            col("id").alias("order_id"), lit(START.date()).alias("folder_date")
        )
        rows = distinct.estimate_alerted_share(alerts, alerts).collect()
        return {row.alerted_orders for row in rows}

    (baseline,) = estimate_distinct(spark.range(0, 200_000, 1, 1))
    assert is_close(baseline, 200_000)
    assert estimate_distinct(
        spark.range(199_999, -1, -1, 3).union(spark.range(5000))
    ) == {baseline}


def test_active_users(spark, data_dir, history):
    users_by_day = defaultdict(list)
    for event in history[0]:
        users_by_day[event.folder_date].append(event.user_id)
    rows = distinct.approx_active_users(spark, data_dir).collect()
    assert_same_rows(
        (row[:2] for row in rows),
        ((day, len(user_ids)) for day, user_ids in users_by_day.items()),
    )
    for row in rows:
        for window_days in (1, 7, 30):
            daily_users = [
                users_by_day[day]
                for day in users_by_day
                if 0 <= (row.folder_date - day).days < window_days
            ]
            assert is_close(
                row[f"users_{window_days}d"], len(set().union(*daily_users) - {None})
            )


def test_total_percentiles(spark, data_dir, history):
    orders, alerts = history
    alerted_ids = {event.order_id for event in alerts} - {None}
    totals_by_group = defaultdict(list)
    for event in sorted(
        (o for o in orders if o.total is not None), key=lambda o: o.total
    ):
        for week in (None, get_week_start(event.folder_date)):
            totals_by_group[week, event.order_id in alerted_ids].append(event.total)
    rows = distribution.approx_total_quantiles(spark, data_dir).collect()
    assert len(rows) == 4 * len(totals_by_group)
    for row in rows:
        totals = totals_by_group[row.week_start, row.alerted]
        min_rank = bisect.bisect_left(totals, row.total) + 1
        max_rank = bisect.bisect(totals, row.total)
        tolerance = 0.002 * len(totals) + 1
        assert row.row_count == len(totals) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(totals) * row.percent / 100
            <= max_rank + tolerance
        )


def test_percentiles_return_input_totals_with_full_decimal_precision(spark):
    totals = ["1234567890123456.78"] * 9 + ["9999999999999999.99"]
    orders = order_rows(spark, [order(total=total) for total in totals])
    rows = distribution.estimate_total_percentiles(
        orders, make_alerts_df(spark, [])
    ).collect()
    assert {
        (row.percent, str(row.total)) for row in rows if row.percent in (50, 99)
    } == {
        (50, totals[0]),
        (99, totals[-1]),
    }


def test_heavy_users(spark, data_dir, history):
    rows = distribution.approx_heavy_users(spark, data_dir).collect()
    for kind, events in zip(("order", "alert"), history):
        counts = Counter(event.user_id for event in events if event.user_id is not None)
        heavy_hitters = {row.user_id: row for row in rows if row.kind == kind}
        assert {
            user for user in counts if counts[user] >= 0.005 * counts.total()
        } <= heavy_hitters.keys()
        for user, row in heavy_hitters.items():
            assert row.all_rows == counts.total()
            assert (
                abs(row.estimated_rows - counts[user])
                <= 0.0025 * row.all_rows
                <= counts[user]
            )


def test_detects_heavy_users_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    user_id = when(row_id % 200 == 0, -1).when(row_id % 500 == 1, -2).otherwise(row_id)
    events_df = spark.range(0, 400_000, 1, 4).select(user_id.alias("user_id"))
    (heavy_hitter,) = distribution.estimate_heavy_users(events_df, ORDERS).collect()
    assert (
        heavy_hitter.user_id == -1 and abs(heavy_hitter.estimated_rows - 2000) <= 1000
    )


def test_weekly_sample(spark, data_dir, history):
    first_seen_dates = {}
    for event in sorted(history[0], key=lambda event: event.folder_date):
        first_seen_dates.setdefault(event.order_id, event.folder_date)
    alerted_ids = {event.order_id for event in history[1]}
    strata = defaultdict(list)
    for order_id in sorted(first_seen_dates.keys() - {None}):
        strata[
            get_week_start(first_seen_dates[order_id]), order_id in alerted_ids
        ].append(order_id)

    orders, alerts = load_histories(spark, data_dir)
    rows = draw_weekly_sample(orders, alerts).collect()
    duplicated_orders = orders.union(orders).repartition(3)
    assert_same_rows(draw_weekly_sample(duplicated_orders, alerts).collect(), rows)
    sample_sizes = Counter((row.week_start, row.alerted) for row in rows)
    assert sample_sizes == {
        stratum: min(50, len(ids)) for stratum, ids in strata.items()
    }
    in_lower_half = []
    for row in rows:
        ids = strata[row.week_start, row.alerted]
        assert (row.stratum_orders, row.weight) == (
            len(ids),
            len(ids) / min(50, len(ids)),
        )
        in_lower_half.append(ids.index(row.order_id) < len(ids) / 2)
    assert abs(sum(in_lower_half) - len(rows) / 2) <= 2.5 * math.sqrt(len(rows))

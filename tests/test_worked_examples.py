"""Query tests on small datasets, checked against hand-computed results instead of another query."""

from decimal import Decimal

import numpy as np
import pytest

from tests.builders import (
    START,
    alert,
    make_alerts_df,
    as_line,
    time_at,
    day_path,
    make_files_df,
    order,
    order_rows,
    write_tables,
)
from tests.comparison import assert_same_rows
from tillwatch.catalog import QUERIES
from tillwatch.events import ORDERS
from tillwatch.plans.quality.raw_files import compare_prefixes
from tillwatch.plans.users.links import propagate_risk


def day(offset):
    return time_at(days=offset).date()


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, orders=(), alerts=()):
        data_dir = write_tables(tmp_path, order_history=orders, alert_history=alerts)
        return QUERIES[name](spark, data_dir).collect()

    return run_query


def test_outage_spans_stalled_periods_until_next_healthy_period(run):
    def make_orders(minutes, count, stored_minutes):
        return [
            order(
                time=time_at(minutes=minutes), stored_at=time_at(minutes=stored_minutes)
            )
        ] * count

    outage = make_orders(0, 6, 60) + make_orders(1, 2, 1) + make_orders(25, 4, 60)
    below_threshold = make_orders(30, 1, 30) + make_orders(40, 9, 60)
    assert run("storage_outages", outage + below_threshold) == [
        (START, time_at(minutes=25), 12, 10, 3600)
    ]


def test_clock_errors_are_corrected_by_whole_hours_or_to_storage_time(run):
    times = {
        1: time_at(hours=5, minutes=-2),
        2: time_at(days=-20_000),
        3: time_at(minutes=29),
        4: time_at(days=-3),
    }
    rows = run(
        "wrong_clock_events",
        [order(n, time=t, stored_at=START) for n, t in times.items()],
    )
    assert_same_rows(
        ((row.order_id, row.fault, row.likely_time) for row in rows),
        [(1, "ahead", time_at(minutes=-2)), (2, "reset", START)],
    )


def test_only_events_under_both_prefixes_count_as_duplicates(spark):
    ids_by_prefix = {"orders": (1, 1, 1, 2, None), "orders-bulk": (1, 1, 3, None)}
    contents = {
        day_path(prefix, START, "a.json"): "\n".join(
            as_line(order(order_id)) for order_id in ids
        )
        for prefix, ids in ids_by_prefix.items()
    }
    rows = compare_prefixes(make_files_df(spark, ORDERS, contents), ORDERS).collect()
    assert rows == [("order", day(0), 4, 3, 1, 2)]


def test_velocity_windows_include_lower_bound_and_exclude_current_timestamp(run):
    minutes = {1: 0, 2: 10, 3: 10, 4: 24 * 60 + 1}
    rows = run(
        "order_velocity",
        [order(n, time=time_at(minutes=m)) for n, m in minutes.items()] * 2,
    )
    assert {row.order_id: row[4:] for row in rows} == {
        1: (0, 0, 0, None),
        2: (1, 1, 10, 600.0),
        3: (1, 1, 10, 600.0),
        4: (0, 2, 20, 85_860.0),
    }


def test_three_consecutive_matching_orders_count_as_two_double_submissions(run):
    seconds = {1: 0, 2: 60, 3: 60, 4: 121}
    orders = [order(n, time=time_at(seconds=s)) for n, s in seconds.items()] + [
        order(5, total="11")
    ]
    rows = run("double_submitted_orders", orders)
    assert {row.order_id: row[4:] for row in rows} == {2: (1, 60.0), 3: (2, 0.0)}


def test_split_order_amount_bounds_are_inclusive(run):
    orders = [
        order(n, total=t) for n, t in enumerate(["399.99", "400", "500", "500.01"])
    ]
    rows = run(
        "split_orders_under_limit", [*orders, order(9, 2, "450")], [alert(2), alert(3)]
    )
    assert rows == [(1, day(0), 2, Decimal(900), START, START, 1)]


def test_suppressed_alerts_do_not_extend_cooldown(run):
    rows = run(
        "alert_cooldown",
        alerts=[alert(time=time_at(minutes=m)) for m in (0, 59, 60, 100, 130)],
    )
    expected = [(0, 2, 59), (60, 2, 100), (130, 1, 130)]
    assert_same_rows(
        rows,
        [
            (1, time_at(minutes=first), n, time_at(minutes=last))
            for first, n, last in expected
        ],
    )


def test_hold_window_starts_after_alert_and_lasts_24_hours(run):
    orders = [
        order(n, time=time_at(seconds=s)) for n, s in enumerate([0, 1, 86_400, 86_401])
    ]
    rows = run("orders_after_alert", orders, [alert(7), alert(8)])
    assert {row.order_id: row[5:] for row in rows} == {1: (8, 1.0), 2: (8, 86_400.0)}


def test_streaks_require_consecutive_days(run):
    alerts = [alert(d % 2, time=time_at(days=d)) for d in (0, 1, 1, 2, 4, 6, 7)]
    expected = [(1, day(0), day(2), 3, 4, 2), (1, day(6), day(7), 2, 2, 2)]
    assert_same_rows(run("user_alert_streaks", alerts=alerts), expected)


def test_concentration_ranks_null_user_first_on_ties(run):
    rows = run(
        "user_alert_concentration", alerts=[alert(1, user) for user in (5, 5, None, 3)]
    )
    assert_same_rows(
        rows, [(5, 2, 1, 2, 0.5), (None, 1, 2, 3, 0.75), (3, 1, 3, 4, 1.0)]
    )


def test_cohorts_count_alerts_only_for_users_active_that_week(run):
    orders = [order(1, 1), order(2, 2), order(3, 1, time=time_at(days=14))]
    alerts = [alert(1, user, time=time_at(days=15)) for user in (1, 2)]
    expected = [(day(0), 0, 2, 2, 0, 1.0), (day(0), 2, 2, 1, 1, 0.5)]
    assert_same_rows(run("weekly_cohort_retention", orders, alerts), expected)


def test_rolling_week_counts_distinct_users(run):
    orders = [
        order(1, user, time=time_at(days=d))
        for user, d in [(2, 0), (1, 0), (1, 6), (1, 7)]
    ]
    rows = run("rolling_week_metrics", orders, [alert()])
    assert {row.folder_date: row[1:] for row in rows} == {
        day(0): (2, 1, 20, 2, 1),
        day(6): (3, 1, 30, 2, 1),
        day(7): (2, 0, 20, 1, 0),
    }


def test_detection_delay_uses_first_alert_per_order(run):
    delays = [(1, -20), (2, 100), (2, 900), (3, 200), (4, 600), (9, 1)]
    alerts = [alert(n, time=time_at(seconds=s)) for n, s in delays]
    rows = run("detection_delay_by_day", [order(n) for n in range(1, 6)], alerts)
    assert rows == [(day(0), 4, 1, 1, 220.0, 100.0, 600.0, 600.0)]


def test_order_id_gaps_count_missing_ids_referenced_by_alerts(run):
    rows = run(
        "order_id_gaps", map(order, (1, 2, 130, 132)), map(alert, (3, 3, 129, 130, 200))
    )
    assert_same_rows(rows, [(3, 129, 2), (131, 131, 0)])


def test_reason_pairs_report_cooccurrence_metrics(run):
    reason_lists = [["b", "a", "a"]] * 3 + [["a"], ["c"], ["c", "b"], []]
    rows = run(
        "reason_pairs", alerts=[alert(razones=reasons) for reasons in reason_lists]
    )
    assert_same_rows(rows, [("a", "b", 3, 4, 4, 3 / 5, 3 * 6 / 16)])


def test_backtest_counts_true_positives_and_false_negatives(run):
    orders = [
        order(1, total="500.01"),
        order(2, item_count=8),
        order(3, total="500"),
        order(4),
    ]
    metrics = {
        row[:2]: row[2:]
        for row in run("rule_threshold_backtest", orders, map(alert, (1, 3)))
    }
    assert (metrics[500, 8], metrics[1000, 20]) == (
        (2, 1, 1, 0.5, 0.5),
        (0, 0, 2, None, 0.0),
    )


def test_mix_and_rate_effects_sum_to_alert_share_change(run):
    # Large orders rise from 1 in 4 to 2 in 4; the small-order alert rate rises from 0% to 50%.
    totals = {0: ["900", "10", "10", "10"], 7: ["900", "900", "10", "10"], 21: ["10"]}
    orders = [
        order(d + n, 1, t, 1, time_at(days=d))
        for d in totals
        for n, t in enumerate(totals[d])
    ]
    assert_same_rows(
        run("alert_share_change_causes", orders, map(alert, (0, 7, 8, 9))),
        [
            (day(7), "amount", 2, 2, 1, 1, 25.0, 0.0),
            (day(7), "neither", 2, 1, 3, 0, -6.25, 31.25),
        ],
    )


def test_return_curves_right_censor_buyers_who_have_not_returned(run):
    visits = [(1, 0), (1, 1), (2, 0), (2, 3), (3, 2), (4, 0), (None, 4)]
    orders = [
        order(n, user, time=time_at(days=d)) for n, (user, d) in enumerate(visits)
    ]
    rows = run("buyer_return_curves", orders)
    assert_same_rows(
        (row[2:] for row in rows if row.first_visit),
        [
            (1, 4, 1, 0, 0.25),
            (2, 3, 0, 1, 0.25),
            (3, 2, 1, 0, 0.625),
            (4, 1, 0, 1, 0.625),
        ],
    )


def test_risk_propagation_matches_exact_solution_with_damping_near_one(spark):
    # A path graph of four users, where the first user has an alerted order.
    orders = [
        order(2 * n + end, n + end, time=time_at(minutes=n))
        for n in range(3)
        for end in range(2)
    ]
    risk_df = propagate_risk(
        order_rows(spark, orders), make_alerts_df(spark, [alert(0)]), 0.95, 1e-4
    )
    transition_matrix = np.array(
        [[0, 1, 0, 0], [0.5, 0, 0.5, 0], [0, 0.5, 0, 0.5], [0, 0, 1, 0]]
    )
    base_risk = np.array([2 / 21, 1 / 22, 1 / 22, 1 / 21])
    expected = np.linalg.solve(np.eye(4) - 0.95 * transition_matrix, 0.05 * base_risk)
    assert [row.risk for row in sorted(risk_df.collect())] == pytest.approx(
        expected, abs=2e-6
    )

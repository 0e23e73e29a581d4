"""Registry of all queries and streaming jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.events import ALERTS, ORDERS, EventKind
from tillwatch.jobs import (
    backfill,
    compact,
    compare,
    erase,
    expire,
    export,
    incremental,
    ingest,
    merge,
    recover,
    report_runs,
    synthesize,
    warehouse,
)
from tillwatch.plans.behaviour import patterns, policies, velocity
from tillwatch.plans.estimates import distinct, distribution
from tillwatch.plans.models import anomalies, clipping, forecast, propensity, segments
from tillwatch.plans.quality import (
    fields,
    gaps,
    incidents,
    raw_files,
    reconciliation,
    versions,
)
from tillwatch.plans.reasons import combinations, rules, texts, usage
from tillwatch.plans.report import cases, daily_rankings, headline, rankings
from tillwatch.plans.trends import causes, delays, drift, hours, periods
from tillwatch.plans.users import links, offenders, profiles, returns
from tillwatch.streaming import alerts, figures, orders, sessions
from tillwatch.streaming.ingest import stream_ingest_history_files
from tillwatch.streaming.job import StreamJob

# A query takes a SparkSession and the directory containing the input tables.
Query = Callable[[SparkSession, str], DataFrame]

QUERIES_BY_TOPIC: dict[str, tuple[Query, ...]] = {
    "The report": (
        report_runs.batch_report,
        report_runs.batch_report_rerun,
        report_runs.batch_report_by_prefix,
        report_runs.date_range_summary,
        compare.compare_report_runs,
        headline.history_summary,
        headline.daily_summary,
        rankings.top_users_by_alerts,
        rankings.highest_order_totals,
        rankings.alert_reason_frequency,
        daily_rankings.daily_top_users_by_alerts,
        daily_rankings.daily_highest_order_totals,
        cases.alerted_orders,
        cases.weekly_review_sample,
    ),
    "Writing histories": (
        synthesize.synthesize_bulk_history,
        synthesize.tag_order_reasons,
        synthesize.sample_alerts_from_orders,
        export.encode_order_events,
        export.write_history_folders,
        export.history_roundtrip_report,
        backfill.backfill_order_events,
    ),
    "Reading and upkeep": (
        ingest.read_order_files,
        ingest.read_alert_files,
        ingest.decode_local_datetime,
        ingest.quarantine_bad_lines,
        recover.recover_lost_events,
        compact.compact_history_files,
        merge.merge_order_files,
        merge.merge_alert_files,
        incremental.incremental_daily_summary,
        warehouse.load_reporting_tables,
        expire.expire_old_history,
        erase.erase_user_events,
    ),
    "Data quality": (
        raw_files.history_folder_inventory,
        raw_files.json_field_drift,
        raw_files.live_bulk_overlap,
        fields.field_quality_by_day,
        fields.late_arrivals_by_day,
        incidents.storage_outages,
        incidents.wrong_clock_events,
        versions.order_versions,
        gaps.order_id_gaps,
        reconciliation.alert_order_mismatches,
        reconciliation.corrected_summary,
    ),
    "Trends": (
        periods.calendar_rollup,
        periods.rolling_week_metrics,
        hours.hour_of_week_profile,
        hours.hourly_alert_spikes,
        delays.detection_delay_by_day,
        drift.order_total_drift,
        causes.alert_share_change_causes,
    ),
    "Reasons and rules": (
        texts.reason_templates,
        texts.reason_text_groups,
        usage.reason_weekly_trend,
        usage.reason_exposure,
        combinations.reason_pairs,
        combinations.frequent_reason_sets,
        rules.alert_rate_by_total_and_items,
        rules.rule_threshold_backtest,
        rules.reason_threshold_fit,
    ),
    "Users": (
        profiles.user_profile,
        profiles.weekly_cohort_retention,
        returns.buyer_return_curves,
        offenders.user_alert_concentration,
        offenders.user_alert_streaks,
        offenders.smoothed_user_alert_rate,
        links.user_rings,
        links.user_risk_propagation,
    ),
    "Behaviour": (
        velocity.order_velocity,
        patterns.double_submitted_orders,
        patterns.split_orders_under_limit,
        patterns.user_spend_outliers,
        policies.orders_after_alert,
        policies.alert_cooldown,
    ),
    "Estimates": (
        distinct.approx_alerted_share,
        distinct.approx_active_users,
        distribution.approx_total_quantiles,
        distribution.approx_heavy_users,
    ),
    "Models": (
        propensity.alert_propensity_model,
        anomalies.order_anomaly_scores,
        segments.user_segments,
        clipping.clipped_total_limits,
        forecast.hourly_order_forecast,
    ),
    "Streaming": (
        stream_ingest_history_files,
        figures.stream_summary,
        figures.stream_top_users_by_alerts,
        figures.stream_hourly_order_metrics,
        figures.stream_reason_sliding_counts,
        alerts.stream_dedupe_alerts,
        alerts.stream_rule_alerts,
        orders.stream_current_orders,
        orders.stream_order_alert_match,
        sessions.stream_user_sessions,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for queries in QUERIES_BY_TOPIC.values() for query in queries
}

# Each streaming job takes one input stream per listed event kind, followed by its output path.
STREAM_JOBS: dict[str, tuple[Callable[..., StreamJob], list[EventKind]]] = {
    "stream_summary": (figures.track_summary, [ORDERS, ALERTS]),
    "stream_top_users_by_alerts": (figures.track_top_users, [ALERTS]),
    "stream_hourly_order_metrics": (figures.track_hours, [ORDERS]),
    "stream_reason_sliding_counts": (figures.track_reasons, [ALERTS]),
    "stream_dedupe_alerts": (alerts.pass_on_alerts, [ALERTS]),
    "stream_rule_alerts": (alerts.raise_alerts, [ORDERS]),
    "stream_current_orders": (orders.track_current_orders, [ORDERS]),
    "stream_order_alert_match": (orders.match_alerts, [ORDERS, ALERTS]),
    "stream_user_sessions": (sessions.track_sessions, [ORDERS]),
}

"""Tests for streaming jobs with late or out-of-order events and mid-batch failures."""

import itertools
import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor, lit, rand

from tests.builders import (
    alert,
    make_alerts_df,
    as_line,
    time_at,
    list_data_files,
    day_path,
    order,
    order_rows,
    write_files,
)
from tests.comparison import assert_same_rows, run_sql
from tillwatch.catalog import STREAM_JOBS
from tillwatch.events import ALERTS, ORDERS
from tillwatch.functions.reasons import HIGH_AMOUNT
from tillwatch.sources.folders import read_events, stream_events
from tillwatch.sources.tables import load_history
from tillwatch.statements import load_statement
from tillwatch.storage import Folder
from tillwatch.streaming.alerts import raise_alerts
from tillwatch.streaming.ingest import ingest_history
from tillwatch.streaming.job import STREAM_DEFAULTS
from tillwatch.streaming.orders import match_alerts
from tillwatch.streaming.replay import StreamReplayer
from tillwatch.streaming.sessions import track_sessions

# Rule alerts are written to daily partition directories, not a table, and have their own crash test.
TABLE_JOBS = [name for name in STREAM_JOBS if name != "stream_rule_alerts"]


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_results_match_sql_despite_out_of_order_events_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    build_job, kinds = STREAM_JOBS[name]
    replayer = StreamReplayer()
    original_touch = Folder.touch
    histories = [load_history(spark, awkward_dir, kind) for kind in kinds]
    random_batch = floor(rand(1) * 3)
    job = build_job(
        *(replayer.stream(df, "*", delivery=random_batch) for df in histories),
        str(tmp_path),
    )

    def run_with_crash(after_commit):
        def failing_commit(folder, marker):
            if after_commit:
                original_touch(folder, marker)
            raise OSError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "touch", failing_commit)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job.catch_up()

    replayer.deliver(0)
    run_with_crash(after_commit=True)
    replayer.deliver(1)
    run_with_crash(after_commit=False)
    replayer.deliver(2)
    job.catch_up()
    assert_same_rows(
        job.result().collect(), run_sql(load_statement(name), awkward_dir)[1]
    )
    assert not any(spark.conf.get(setting, None) for setting in STREAM_DEFAULTS)


def test_order_is_unmatched_until_its_alert_arrives(spark, tmp_path):
    replayer = StreamReplayer()
    alerts_df = make_alerts_df(
        spark, [alert(time=time_at(seconds=599)), alert(time=time_at(seconds=600))]
    )
    job = match_alerts(
        replayer.stream(order_rows(spark, [order()]), "*", delivery=lit(0)),
        replayer.stream(alerts_df, "*", delivery=lit(1)),
        str(tmp_path),
    )
    for batch_index, expected_delay in enumerate([None, 599.0]):
        replayer.deliver(batch_index)
        job.catch_up()
        assert [row.delay_seconds for row in job.result().collect()] == [expected_delay]


def test_backdated_files_in_old_partitions_are_ingested_exactly_once(spark, tmp_path):
    write_files(
        tmp_path, {day_path("orders", time_at(days=0), "a.json"): as_line(order(1))}
    )
    ingest_history(spark, ORDERS, f"{tmp_path}/orders", f"{tmp_path}/job").catch_up()
    late_path = day_path("orders", time_at(days=-400), "b.json")
    write_files(tmp_path, {late_path: as_line(order(2))})
    os.utime(tmp_path / late_path, (1e9, 1e9))
    restarted = ingest_history(spark, ORDERS, f"{tmp_path}/orders", f"{tmp_path}/job")
    restarted.catch_up()
    assert_same_rows(
        restarted.result().select("order_id", "folder_date").collect(),
        [(1, time_at(days=0).date()), (2, time_at(days=-400).date())],
    )


def test_running_job_reads_json_and_writes_alerts_to_daily_partitions(spark, tmp_path):
    lines = [as_line(order(1, total="500.01")), as_line(order(2)), "{made-up junk"]
    write_files(
        tmp_path, {day_path("orders", time_at(days=3), "a.json"): "\n".join(lines)}
    )
    job = raise_alerts(
        stream_events(spark, ORDERS, f"{tmp_path}/orders"), f"{tmp_path}/job"
    )
    query = job.start("100 milliseconds")
    query.processAllAvailable()
    query.stop()
    (output_file,) = list_data_files(
        tmp_path / day_path("job/alerts", time_at(days=0), "")
    )
    assert json.loads(output_file.read_text())["razones"] == [HIGH_AMOUNT]
    assert (
        job.result().where("detected IS NOT NULL AND stored_at IS NOT NULL").count()
        == 1
    )


def test_alerts_are_appended_to_history_exactly_once_despite_crashes(
    spark, tmp_path, monkeypatch
):
    history_path = f"{tmp_path}/alerts"
    existing_json = "\n".join(as_line(alert(order_id)) for order_id in range(5))
    write_files(
        tmp_path, {day_path("alerts", time_at(days=0), "old.json"): existing_json}
    )
    replayer = StreamReplayer()
    orders_df = order_rows(
        spark, [order(10 + n, total="900", time=time_at(days=n)) for n in range(3)]
    )
    job = raise_alerts(
        replayer.stream(orders_df, "*", delivery=lit(0)),
        f"{tmp_path}/job",
        history_path,
    )
    replayer.deliver(0)

    def count_alerts_after_crash(method_name, fail_on_call):
        original_method = getattr(Folder, method_name)
        call_counter = itertools.count(1)

        def failing_method(*args, **kwargs):
            if next(call_counter) == fail_on_call:
                raise OSError("made-up crash")
            original_method(*args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, method_name, failing_method)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job.catch_up()
        return read_events(spark, ALERTS, history_path).count()

    assert count_alerts_after_crash("touch", 1) == 5
    assert count_alerts_after_crash("rename", 2) == 6
    job.catch_up()
    assert sorted(row.order_id for row in job.result().collect()) == [
        0,
        1,
        2,
        3,
        4,
        10,
        11,
        12,
    ]


def test_late_order_merges_sessions_spanning_multiple_days(spark, tmp_path):
    # One order every 30 minutes for five days. The order at the end of day four arrives last.
    orders_df = order_rows(
        spark, [order(n, time=time_at(minutes=30 * n)) for n in range(241)]
    )
    replayer = StreamReplayer(2)
    stream_df = replayer.stream(
        orders_df, "*", delivery=(col("order_id") == 192).cast("int")
    )
    (session,) = replayer.run(track_sessions(stream_df, str(tmp_path))).collect()
    assert session[:4] == (1, time_at(days=0), time_at(days=5), 241)

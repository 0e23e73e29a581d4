"""Tests for versioned tables, the batch jobs that maintain them, and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, uuid

from tests.builders import (
    START,
    alert,
    make_alerts_df,
    as_line,
    time_at,
    list_data_files,
    day_path,
    make_files_df,
    order,
    order_rows,
    table,
)
from tests.comparison import assert_same_rows
from tillwatch import storage
from tillwatch.catalog import QUERIES
from tillwatch.events import ORDERS
from tillwatch.jobs import merge
from tillwatch.jobs.incremental import DailySummaryJob
from tillwatch.sinks.table import (
    KEPT_VERSIONS,
    REMOVED,
    VersionedTable,
    id_range_partitions,
)


def test_update_upserts_and_deletes_rows_by_key(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path), ["key"], "key bigint, value string")
    assert target.read().collect() == []
    target.update(
        table(spark, "key value", [(1, "a"), (2, "a"), (3, "a"), (None, "a")])
    )
    target.update(
        table(spark, f"key value {REMOVED}", [(1, "b", True), (None, "b", False)])
    )
    assert_same_rows(target.read().collect(), [(2, "a"), (3, "a"), (None, "b")])
    target.update(
        table(spark, f"key value {REMOVED}", [(1, "c", False), (2, "c", True)]), 300
    )
    expected = [(1, "c"), (3, "a"), (None, "b")]
    assert_same_rows(target.read().collect(), expected)
    reopened = VersionedTable(spark, str(tmp_path), ["key"])
    assert reopened.version == 300
    assert_same_rows(reopened.read().collect(), expected)


def test_update_handles_empty_batches_and_null_or_duplicate_keys(spark, tmp_path):
    target = VersionedTable(
        spark, str(tmp_path), ["key"], partition=id_range_partitions("key", 128)
    )
    initial_rows = [(None, "a"), (1, "a"), (1, "a"), (-1, None)]
    df = table(spark, "key value", initial_rows)
    for changes_df in (df.limit(0), df, df.limit(0), df.distinct().where("rand() > 2")):
        assert target.update(changes_df)
    assert_same_rows(target.read().collect(), initial_rows)
    target.update(
        table(spark, f"key value {REMOVED}", [(200, "b", True), (300, "b", False)])
    )
    latest_rows = [(None, "c"), (None, "c"), (1, "c"), (400, "c")]
    target.update(table(spark, "key value", latest_rows))
    assert_same_rows(target.read().collect(), [*latest_rows, (-1, None), (300, "b")])


def test_versioned_writes_are_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    target = VersionedTable(spark, str(tmp_path))
    assert target.update(spark.range(2), version=0)
    assert not target.update(spark.range(2), version=0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage.Folder, "touch", lambda *_: 1 / 0)
        target.update(spark.range(5), version=1)
    assert target.read().count() == 2
    assert target.update(spark.range(5), version=1)
    assert target.read().count() == 7


def test_repeated_updates_never_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    target = VersionedTable(
        spark, str(tmp_path), ["id"], partition=id_range_partitions("id", 128)
    )
    target.update(spark.range(300).withColumn("step", lit(0)))
    unaffected_files = {
        file: file.read_bytes() for file in tmp_path.rglob("_part=[01]/*.parquet")
    }
    for file in unaffected_files:
        file.write_bytes(b"made-up damage that fails any read")
    for step in range(1, 67):
        target.update(spark.range(299, 301, 1, 1).withColumn("step", lit(step)))
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert dict(target.read().groupBy("step").count().collect()) == {0: 299, 66: 2}
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        == len(unaffected_files) + 1 + KEPT_VERSIONS
    )


def test_appends_compact_only_fragmented_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwatch.sinks.table.MAX_PIECES", 2)
    target = VersionedTable(
        spark, str(tmp_path), partition=id_range_partitions("id", 128)
    )
    target.update(spark.range(130))
    first_partition_files = target.read([0]).inputFiles()
    for _ in range(2):
        target.update(spark.range(200, 201))
    assert target.read([0]).inputFiles() == first_partition_files
    assert (len(target.read([1]).inputFiles()), target.read().count()) == (1, 132)


def test_table_never_deletes_files_from_previous_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwatch.sinks.table.KEPT_VERSIONS", 0)
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    previous_files = list_data_files(tmp_path)
    VersionedTable(spark, str(tmp_path)).replace(spark.range(2))
    assert set(previous_files) < set(list_data_files(tmp_path))


def test_merge_reads_only_partitions_with_incoming_ids(spark, tmp_path):
    high_id = 1 << 30
    orders = merge.create_order_table(
        order_rows(spark, [order(1), order(high_id)]), f"{tmp_path}/o"
    )
    alerts = merge.create_alert_table(
        make_alerts_df(spark, [alert(1), alert(high_id)]), f"{tmp_path}/a"
    )
    for file in tmp_path.rglob("_part=0/*.parquet"):
        file.write_bytes(b"made-up damage that fails any read")
    merge.upsert_orders(
        orders, order_rows(spark, [order(high_id, total="11"), order(high_id + 1)])
    )
    merge.insert_new_alerts(
        alerts, make_alerts_df(spark, [alert(high_id), alert(high_id + 1)])
    )
    assert [target.read([high_id >> 22]).count() for target in (orders, alerts)] == [
        2,
        2,
    ]


def test_order_upsert_is_idempotent(spark, tmp_path):
    history_df = order_rows(spark, [order(1), order(2), order(3)])
    incoming_df = order_rows(
        spark, [order(1), order(2, total="11"), order(3, total=None), order(4)]
    )
    for _ in range(2):
        target = merge.create_order_table(history_df, str(tmp_path))
        merge.upsert_orders(target, incoming_df)
        changes = dict(target.read().select("order_id", "change").collect())
        assert changes == {1: "kept", 2: "updated", 3: "kept", 4: "inserted"}
        assert target.read().count() == 4


def test_alert_merge_is_idempotent(spark, tmp_path):
    existing = [alert(None), alert(1, razones=None)]
    incoming_df = make_alerts_df(
        spark, [*existing, alert(1, razones=[]), alert(1, razones=[])]
    )
    for _ in range(2):
        target = merge.create_alert_table(
            make_alerts_df(spark, existing), str(tmp_path)
        )
        merge.insert_new_alerts(target, incoming_df)
        assert_same_rows(
            target.read().select("order_id", "razones", "origin").collect(),
            [(None, ["x"], "history"), (1, None, "history"), (1, [], "files")],
        )


def test_daily_summary_updates_only_days_with_new_files_and_resumes_after_restart(
    spark, tmp_path
):
    def make_daily_files(*days):
        paths = (
            day_path("orders", time_at(days=day), f"{n}.json")
            for n, day in enumerate(days)
        )
        return make_files_df(spark, ORDERS, dict.fromkeys(paths, as_line(order())))

    job = DailySummaryJob(spark, str(tmp_path))
    job.run(make_daily_files(0, 1))
    job.record_files(make_daily_files(0, 1, 1))
    restarted = DailySummaryJob(spark, str(tmp_path))
    restarted.run(make_daily_files(0, 1, 1, 1))
    restarted.run(make_daily_files(0, 1, 1, 1))
    assert_same_rows(
        restarted.summary.read()
        .select("folder_date", "last_run", "totalOrders")
        .collect(),
        [(START.date(), 1, 1), (time_at(days=1).date(), 2, 3)],
    )


def test_materialize_writes_to_checkpoint_dir_and_returns_stable_rows(spark):
    checkpoint_dir = spark.conf.get(
        storage.CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
    )
    df = storage.materialize(spark.range(5).select(uuid()))
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())
    assert_same_rows(df.collect(), df.alias("again").collect())


@pytest.mark.parametrize(
    "name", ["alert_cooldown", "frequent_reason_sets", "order_velocity"]
)
def test_results_survive_loss_of_shuffle_output_and_cached_blocks(
    spark, awkward_dir, name
):
    result_df = QUERIES[name](spark, awkward_dir)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(result_df.collect(), expected)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")

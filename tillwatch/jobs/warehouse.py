"""Fact and dimension tables for dashboards, with surrogate keys that are stable across loads."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    spark_partition_id,
    when,
)

from tillwatch.events import ALERTS, KINDS, ORDERS, EventKind
from tillwatch.functions.amounts import amount_sum
from tillwatch.operators.sequences import Sequences, row_number
from tillwatch.operators.skew import find_hot_keys, salted_join
from tillwatch.operators.stacking import union_by_name
from tillwatch.session import map_concurrently
from tillwatch.sinks.table import VersionedTable
from tillwatch.sources.files import parse_file_events
from tillwatch.sources.tables import load_files, load_history
from tillwatch.storage import materialize, scratch_path

# Surrogate key for a null day or user.
UNKNOWN_KEY = 0


class Dimension(NamedTuple):
    name: str
    column: str
    sql_type: str

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def schema(self) -> str:
        return f"{self.key} bigint, {self.column} {self.sql_type}, load int"


DAY = Dimension("day", "folder_date", "date")
USER = Dimension("user", "user_id", "bigint")
REASON = Dimension("reason", "razon", "string")
DIMENSIONS = (DAY, USER, REASON)


class Warehouse:
    """A star schema under one path: three dimensions, two fact tables and an alert-reason bridge.

    Loads are numbered from 1, and each table uses the load number as its version. This makes loads
    idempotent: a repeated or restarted load skips the tables it has already committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        def open_table(name: str, schema: str | None = None) -> VersionedTable:
            return VersionedTable(
                spark, f"{path}/{name}", (), schema, partition=col("load")
            )

        self._spark = spark
        self.dimensions = {
            dim: open_table(f"{dim.name}s", dim.schema) for dim in DIMENSIONS
        }
        self.facts = {kind: open_table(f"{kind.name}-facts") for kind in KINDS}
        self.alert_reasons = open_table("alert-reasons")

    def load(self, load_id: int, events: Mapping[EventKind, DataFrame]) -> None:
        """Append every event row as a fact. Only dimensions are read from earlier loads."""
        last_started_load = max(table.version for table in self.dimensions.values())
        if self.alert_reasons.version < last_started_load < load_id:
            raise RuntimeError(
                f"load {last_started_load} must be finished before load {load_id}"
            )
        spark = self._spark
        combined_df = union_by_name(
            *(df.select(DAY.column, USER.column) for df in events.values())
        )
        members = {
            DAY: combined_df,
            USER: combined_df,
            REASON: _explode_reasons(events[ALERTS]),
        }
        map_concurrently(
            spark, lambda dim: self._extend(dim, members[dim], load_id), members
        )
        map_concurrently(
            spark, lambda kind: self._add_facts(kind, events[kind], load_id), KINDS
        )

        facts = {kind: table.read([load_id]) for kind, table in self.facts.items()}
        bridge_df = self._with_key(
            _explode_reasons(facts[ALERTS], "load", "alert_no"), REASON
        )
        self.alert_reasons.update(bridge_df, load_id)
        combined_df = union_by_name(
            *(df.select(DAY.key, USER.key) for df in facts.values())
        )
        foreign_keys = {
            DAY: combined_df,
            USER: combined_df,
            REASON: self.alert_reasons.read([load_id]),
        }
        map_concurrently(
            spark, lambda dim: self._check_keys(dim, foreign_keys[dim]), foreign_keys
        )

    def usage(self) -> DataFrame:
        """Return every dimension member with its fact counts and total order amount."""
        dfs = []
        for dimension in DIMENSIONS:
            dimension_name = lit(dimension.name).alias("dimension")
            group_keys = [dimension_name, col(dimension.key).alias("member_key")]
            member = col(dimension.column).cast("string").alias("member")
            dfs.append(
                self.dimensions[dimension].read().select(*group_keys, member, "load")
            )
            alert_table = (
                self.alert_reasons if dimension == REASON else self.facts[ALERTS]
            )
            dfs.append(
                alert_table.read()
                .groupBy(*group_keys)
                .agg(count("*").alias("alert_facts"))
            )
            if dimension != REASON:
                order_aggs = count("*").alias("order_facts"), F.sum("total").alias(
                    "order_amount"
                )
                dfs.append(
                    self.facts[ORDERS].read().groupBy(*group_keys).agg(*order_aggs)
                )
        return (
            union_by_name(*dfs)
            .fillna({"order_facts": 0, "alert_facts": 0})
            .groupBy("dimension", "member_key")
            .agg(
                F.max("member").alias("member"),
                F.max("load").alias("first_load"),
                F.sum("order_facts").alias("order_facts"),
                F.sum("alert_facts").alias("alert_facts"),
                amount_sum("order_amount").alias("order_amount"),
            )
        )

    def _extend(self, dimension: Dimension, df: DataFrame, load_id: int) -> None:
        """Insert new dimension members, assigning the next surrogate keys in ascending order."""
        table = self.dimensions[dimension]
        column = dimension.column
        if table.version >= load_id:
            return
        existing_df = table.read()
        incoming_df = df.select(column).distinct()
        new_df = materialize(
            incoming_df.join(
                existing_df, incoming_df[column].eqNullSafe(existing_df[column]), "anti"
            )
        )
        max_key = existing_df.agg(F.max(dimension.key)).first()[0] or UNKNOWN_KEY
        numbered_df = (
            Sequences.of(new_df.dropna(), [], [column]).measure(place=row_number()).rows
        )
        surrogate_key = coalesce(col("place") + max_key, lit(UNKNOWN_KEY)).alias(
            dimension.key
        )
        keyed_df = union_by_name(
            numbered_df, new_df.where(col(column).isNull())
        ).select(surrogate_key, column)
        table.update(keyed_df.withColumn("load", lit(load_id)), load_id)

    def _add_facts(self, kind: EventKind, events: DataFrame, load_id: int) -> None:
        if self.facts[kind].version >= load_id:
            return
        source_df = events.select(*kind.table_columns, kind.time).drop(
            kind.time_array.column
        )
        facts = self._with_key(self._with_key(source_df, DAY), USER, source_df)
        if kind == ALERTS:
            # (load, alert_no) uniquely identifies an alert. The numbering is deterministic, since
            # the last sort key only spreads large groups of exact duplicates across tasks.
            facts = facts.withColumn("task", spark_partition_id())
            facts = (
                Sequences.of(facts, [], facts.columns)
                .measure(alert_no=row_number())
                .rows
            )
            facts = facts.drop("task")
        self.facts[kind].update(facts.withColumn("load", lit(load_id)), load_id)

    def _with_key(
        self, df: DataFrame, dimension: Dimension, source_df: DataFrame | None = None
    ) -> DataFrame:
        """Replace natural keys with surrogate keys. Detect hot keys in ``source_df`` if given."""
        column = dimension.column
        members = self.dimensions[dimension].read().drop("load")
        joined_df = salted_join(
            df, members, [column], hot=find_hot_keys(source_df or df, [column])
        )
        surrogate_key = when(col(column).isNull(), UNKNOWN_KEY).otherwise(
            col(dimension.key)
        )
        return joined_df.withColumn(dimension.key, surrogate_key).drop(column)

    def _check_keys(self, dimension: Dimension, df: DataFrame) -> None:
        foreign_keys = df.select(dimension.key).distinct()
        if not foreign_keys.join(
            self.dimensions[dimension].read(), dimension.key, "anti"
        ).isEmpty():
            raise RuntimeError(
                f"some facts refer to a {dimension.name} that is not stored"
            )


def _explode_reasons(alerts: DataFrame, *passthrough_columns: str) -> DataFrame:
    distinct_reasons = array_distinct(array_compact("razones"))
    return alerts.select(
        *passthrough_columns, explode(distinct_reasons).alias(REASON.column)
    )


def load_reporting_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the histories, then the raw files, into a star schema and count facts per member."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.load(1, {kind: load_history(spark, data_dir, kind) for kind in KINDS})
    parsed = {
        kind: parse_file_events(load_files(spark, data_dir, kind), kind)
        for kind in KINDS
    }
    warehouse.load(2, {kind: materialize(events) for kind, events in parsed.items()})
    return warehouse.usage()

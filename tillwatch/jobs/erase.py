"""Process deletion requests by copying all four histories without the given users' events.

An event is erased if it belongs to one of the users, or has a null user id and an order id that
any history links to them. The sources are left for their owner to delete once the copy is accepted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    exists,
    format_string,
    json_array_length,
    lit,
    posexplode,
    size,
    when,
)

from tillwatch.events import KINDS, ORDERS, EventKind
from tillwatch.functions.amounts import amount_sum
from tillwatch.functions.evaluation import evaluate_once
from tillwatch.functions.layout import (
    CHUNK_SIZE,
    DAY_PARTITION_COLUMNS,
    day_partition_columns,
)
from tillwatch.operators.skew import salted_join
from tillwatch.operators.stacking import union_by_name
from tillwatch.session import map_concurrently
from tillwatch.sinks.folders import move_partitions_to_prefixes
from tillwatch.sources.files import explode_file_lines
from tillwatch.sources.folders import read_lines
from tillwatch.sources.lines import (
    split_json_array,
    parse_line_events,
    with_parsed_events,
)
from tillwatch.sources.tables import load_all_files, load_history
from tillwatch.storage import Folder, materialize, replacing, scratch_path, unique_name

ERASURE_USER_IDS = (86, 412, 3958)
RAW, REVIEW, AUDIT = "raw", "review", "audit"

# Both event kinds have these fields.
_ID_COLUMNS = ["order_id", "user_id"]
_FIELDS = ORDERS.fields_for([*_ID_COLUMNS, "total"])
_LINE_KEY = ["kind", "file_path", "line_no"]


@dataclass(frozen=True)
class _ErasureRequest:
    users: list[int]
    their_orders: DataFrame

    def judge(self, events: DataFrame) -> DataFrame:
        """Add the ``erased`` flag. Only events with a null user id need the order lookup."""
        needs_lookup = col("user_id").isNull() & col("order_id").isNotNull()
        by_user = events.where(~needs_lookup).withColumn(
            "erased", col("user_id").isin(self.users)
        )
        order_flags = self.their_orders.withColumn("erased", lit(True))
        by_order = salted_join(events.where(needs_lookup), order_flags, ["order_id"])
        return by_user.unionByName(by_order).fillna({"erased": False})


def erase_users(
    histories: Mapping[EventKind, DataFrame],
    files: DataFrame,
    user_ids: Sequence[int],
    output_path: str,
) -> DataFrame:
    """Write the cleaned histories under ``output_path``, and return the audit table stored there.

    The typed histories keep their table names. ``raw`` holds the retained lines by prefix and day
    partition; lines from hidden files go to hidden files. A line is preserved byte for byte unless
    one of its events is erased. ``review`` lists retained lines that may still hold the users'
    data: those with a null user id or with unparsed text. The output is published only after it
    has been read back and verified to contain none of the users' events.
    """
    spark, users = files.sparkSession, list(user_ids)
    all_files = files.withColumns({"stays_hidden": col("hidden"), "hidden": lit(False)})
    lines = materialize(with_parsed_events(explode_file_lines(all_files), _FIELDS))
    file_events = lines.select(
        *_LINE_KEY, "folder_date", posexplode("events").alias("place", "event")
    )
    file_events = ORDERS.from_json_names(
        file_events.select("*", "event.*").drop("event")
    )

    # Only candidate events can be erased. Flag them once and reuse the result for all outputs.
    events = _union_histories(histories, file_events)
    is_candidate = _is_erasure_candidate(col("user_id"), users)
    candidates = materialize(events.where(is_candidate))
    request = _ErasureRequest(users, materialize(_get_lookup_orders(candidates, users)))
    flagged = materialize(request.judge(candidates))
    unaffected = events.where(~is_candidate).withColumn("erased", lit(False))

    flagged_file_events = flagged.where(col("line_no").isNotNull())
    retained_lines = _kept_lines(lines, flagged_file_events, users)
    tables = {
        f"{kind.name}_history.parquet": _filter_retained_rows(
            history, kind, flagged, users
        )
        for kind, history in histories.items()
    }
    tables[REVIEW] = retained_lines.where(_needs_review()).select(*_LINE_KEY, "line")
    tables[AUDIT] = _build_audit_table(union_by_name(unaffected, flagged))
    with replacing(spark, output_path) as staging:
        map_concurrently(
            spark,
            lambda name: tables[name].write.parquet(f"{staging.path}/{name}"),
            tables,
        )
        lines_dir = unique_name("lines")
        _write_lines(retained_lines, f"{staging.path}/{lines_dir}")
        raw = parse_line_events(
            read_lines(spark, [f"{staging.path}/{lines_dir}"]), ORDERS, _ID_COLUMNS
        )
        typed = [load_history(spark, staging.path, kind) for kind in histories]
        if not _get_user_event_ids([raw, *typed], users).isEmpty():
            raise RuntimeError("events of the users are left in the written data")
        _publish_lines(staging, lines_dir)
    return spark.read.parquet(f"{output_path}/{AUDIT}")


def _get_user_event_ids(histories: Sequence[DataFrame], users: list[int]) -> DataFrame:
    """Return the order and user ids of the given users' events."""
    return union_by_name(*(df.select(*_ID_COLUMNS) for df in histories)).where(
        col("user_id").isin(users)
    )


def _is_erasure_candidate(user_id: Column, users: list[int]) -> Column:
    """Return whether an event may belong to the users: its user id is null or one of theirs."""
    return user_id.isNull() | user_id.isin(users)


def _union_histories(
    histories: Mapping[EventKind, DataFrame], file_events: DataFrame
) -> DataFrame:
    """Union all histories, adding each event's table name as ``source``."""
    typed = (
        history.select(lit(f"{kind.name}_history").alias("source"), *kind.table_columns)
        for kind, history in histories.items()
    )
    return union_by_name(
        *typed, file_events.withColumn("source", concat("kind", lit("_files")))
    )


def _get_lookup_orders(events: DataFrame, users: list[int]) -> DataFrame:
    """Return the users' order ids that also occur with a null user id. Only these are looked up."""
    user_id = col("user_id")
    return (
        union_by_name(
            _get_user_event_ids([events], users),
            events.where(user_id.isNull()).select(*_ID_COLUMNS),
        )
        .where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            (bool_or(user_id.isNotNull()) & bool_or(user_id.isNull())).alias("has_both")
        )
        .where("has_both")
        .select("order_id")
    )


def _filter_retained_rows(
    history: DataFrame, kind: EventKind, flagged: DataFrame, users: list[int]
) -> DataFrame:
    """Filter a typed history to other users' events and the candidates that were not erased."""
    unaffected = history.where(~_is_erasure_candidate(col("user_id"), users))
    retained = flagged.where((col("source") == f"{kind.name}_history") & ~col("erased"))
    return union_by_name(
        *(df.select(*kind.table_columns) for df in (unaffected, retained))
    )


def _kept_lines(lines: DataFrame, flagged: DataFrame, users: list[int]) -> DataFrame:
    """Return the lines and their ``events`` after erasure. Only candidate lines are shuffled."""
    erased_positions = (
        flagged.where("erased")
        .groupBy(*_LINE_KEY)
        .agg(collect_list("place").alias("lost"))
    )
    is_candidate = exists(
        "events", lambda event: _is_erasure_candidate(event["userId"], users)
    )
    has_erasures = col("lost").isNotNull()

    def drop_erased(items: Column | str) -> Column:
        return F.filter(items, lambda _, pos: ~array_contains("lost", pos))

    members = col("members")
    rewritten_line = format_string(
        "[%s]%s", array_join(drop_erased(members["objects"]), ","), members["rest"]
    )
    candidates = (
        lines.where(is_candidate)
        .join(erased_positions, _LINE_KEY, "left")
        .where(~has_erasures | (size("lost") < size("events")))
        .withColumn(
            "members", evaluate_once(when(has_erasures, split_json_array(col("line"))))
        )
        .withColumn("line", when(has_erasures, rewritten_line).otherwise(col("line")))
        .withColumn(
            "events", when(has_erasures, drop_erased("events")).otherwise(col("events"))
        )
    )
    # Materialize so the review table and the raw output don't each recompute the join and rewrite.
    return lines.where(~is_candidate).unionByName(
        materialize(candidates.select(*lines.columns))
    )


def _needs_review() -> Column:
    # "[<line>,0]" has length 2 only if the line is exactly one complete JSON value.
    is_fully_parsed = json_array_length(
        concat(lit("["), "line", lit(",0]"))
    ).eqNullSafe(2)
    return exists("events", lambda event: event["userId"].isNull()) | ~is_fully_parsed


def _build_audit_table(flagged: DataFrame) -> DataFrame:
    is_erased = col("erased")
    return flagged.groupBy("source", "folder_date").agg(
        count_if(is_erased).alias("erased_rows"),
        count_if(is_erased & col("user_id").isNull()).alias("erased_by_order"),
        count_if(~is_erased).alias("kept_rows"),
        amount_sum(when(~is_erased, col("total"))).alias("kept_total"),
        count_distinct(when(is_erased, col("file_path"))).alias("changed_files"),
    )


def _write_lines(lines: DataFrame, path: str) -> None:
    partition_columns = ["stays_hidden", "kind", "prefix"]
    (
        lines.select(*partition_columns, "folder_date", "line")
        .hint("rebalance", *partition_columns, "folder_date")
        .select(*partition_columns, *day_partition_columns("folder_date"), "line")
        .write.option("maxRecordsPerFile", CHUNK_SIZE)
        .partitionBy(*partition_columns, *DAY_PARTITION_COLUMNS)
        .text(path)
    )


def _publish_lines(staging: Folder, lines_dir: str) -> None:
    """Move the lines to ``raw``. Spark cannot write hidden files, so add their ``_`` prefix here."""
    visible_dir, hidden_dir = (
        f"{lines_dir}/stays_hidden={flag}" for flag in ("false", "true")
    )
    for file in staging.files(hidden_dir):
        folder, _, name = file.removeprefix(hidden_dir).rpartition("/")
        staging.rename(file, f"{visible_dir}{folder}/_{name}")
    move_partitions_to_prefixes(staging, visible_dir, RAW)
    staging.discard_own(lines_dir)


def erase_user_events(
    spark: SparkSession, data_dir: str, user_ids: Sequence[int] = ERASURE_USER_IDS
) -> DataFrame:
    """Erase the users' events from the typed and raw histories, and return a daily audit table."""
    histories = {kind: load_history(spark, data_dir, kind) for kind in KINDS}
    files = load_all_files(spark, data_dir)
    return erase_users(histories, files, user_ids, scratch_path(spark, "erased"))

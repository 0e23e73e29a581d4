"""Order and alert event schemas, mapping JSON field names to column names.

The library uses *event rows* throughout: the seven fields under their column names, the
``folder_date`` of the event's day partition, and the decoded event time (``created`` for orders,
``detected`` for alerts). JSON field names are used only when reading or writing files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.amounts import AMOUNT_TYPE
from tillwatch.functions.evaluation import evaluate_once
from tillwatch.functions.times import decode_time_array


class Field(NamedTuple):
    json_name: str
    column: str
    sql_type: str


@dataclass(frozen=True)
class EventKind:
    """Schema and storage layout for orders or alerts. Only their last two fields differ."""

    name: str
    event_type: str
    detail: Field
    time_array: Field
    time: str

    @property
    def fields(self) -> tuple[Field, ...]:
        """The seven event fields in storage order."""
        return (
            Field("eventType", "event_type", "string"),
            Field("storedAt", "stored_at", "timestamp"),
            Field("orderId", "order_id", "bigint"),
            Field("userId", "user_id", "bigint"),
            Field("total", "total", AMOUNT_TYPE),
            self.detail,
            self.time_array,
        )

    def fields_for(self, columns: Sequence[str]) -> tuple[Field, ...]:
        """Return the fields matching ``columns``, or all fields if it is empty."""
        return tuple(
            field for field in self.fields if not columns or field.column in columns
        )

    @property
    def live_prefix(self) -> str:
        """The path prefix for live events, written one per file."""
        return f"{self.name}s"

    @property
    def bulk_prefix(self) -> str:
        """The path prefix for bulk events, written in chunks."""
        return f"{self.name}s-bulk"

    @property
    def typed_folder(self) -> str:
        """The directory for parsed events, named to avoid colliding with the raw prefixes."""
        return f"typed-{self.name}s"

    @property
    def json_schema(self) -> str:
        return ", ".join(f"{field.json_name} {field.sql_type}" for field in self.fields)

    @property
    def table_columns(self) -> list[str]:
        return [*(field.column for field in self.fields), "folder_date"]

    @property
    def table_schema(self) -> str:
        columns = [f"{field.column} {field.sql_type}" for field in self.fields]
        return ", ".join([*columns, "folder_date date"])

    @cached_property
    def _decoded_time(self) -> Column:
        return decode_time_array(self.time_array.column)

    def with_time(self, df: DataFrame) -> DataFrame:
        """Add the event time column, decoded from the time array."""
        return df.withColumn(self.time, self._decoded_time)

    def from_json_names(self, df: DataFrame) -> DataFrame:
        """Rename JSON fields to their column names and decode the time array if present."""
        df = df.withColumnsRenamed(
            {field.json_name: field.column for field in self.fields}
        )
        return self.with_time(df) if self.time_array.column in df.columns else df

    def stored_fields(self) -> list[Column]:
        """Return the seven fields aliased to their JSON names, with event time as an array."""
        return [col(field.column).alias(field.json_name) for field in self.fields]

    def decoded_fields(self) -> list[Column]:
        """Return the seven fields aliased to their JSON names, with event time as a timestamp."""
        return [
            *self.stored_fields()[:-1],
            col(self.time).alias(self.time_array.json_name),
        ]


def filter_with_event_time(df: DataFrame, time_col: str) -> DataFrame:
    """Keep rows with a non-null event time (``created`` or ``detected``), decoding it only once."""
    return df.withColumn(time_col, evaluate_once(time_col)).where(
        col(time_col).isNotNull()
    )


ORDERS = EventKind(
    name="order",
    event_type="CREATED",
    detail=Field("itemCount", "item_count", "int"),
    time_array=Field("createdAt", "created_at", "array<int>"),
    time="created",
)
ALERTS = EventKind(
    name="alert",
    event_type="ALERT",
    detail=Field("razones", "razones", "array<string>"),
    time_array=Field("detectedAt", "detected_at", "array<int>"),
    time="detected",
)
KINDS = (ORDERS, ALERTS)

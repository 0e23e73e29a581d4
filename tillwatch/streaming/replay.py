"""Replay of historical events to backfill a streaming job's tables before it goes live."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, floor, greatest, least, lit

from tillwatch.functions.times import utc_date
from tillwatch.storage import Folder, scratch_path
from tillwatch.streaming.job import StreamJob, streaming_session

NUM_BATCHES = 3


class StreamReplayer:
    """Replays static DataFrames as file streams delivered in multiple batches."""

    def __init__(self, num_batches: int = NUM_BATCHES):
        self._deliveries = num_batches
        self._sources: list[Folder] = []

    def stream(
        self, events: DataFrame, *columns: str, delivery: Column | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame with the selected columns of ``events``.

        Rows arrive roughly in ingestion order, unless ``delivery`` gives a zero-based batch index.
        """
        spark = events.sparkSession
        source = Folder(spark, scratch_path(spark, "replay"))
        if delivery is None:
            delivery = self._by_day_of_arrival(events)
        batched = events.select(*columns, delivery.alias("delivery"))
        batched.write.partitionBy("delivery").parquet(f"{source.path}/waiting")
        source.create("arrived")
        self._sources.append(source)
        reader = streaming_session(spark).readStream.schema(
            batched.drop("delivery").schema
        )
        return reader.option("recursiveFileLookup", True).parquet(
            f"{source.path}/arrived"
        )

    def deliver(self, batch_index: int) -> None:
        """Make the given batch available in every stream."""
        for source in self._sources:
            if source.exists(f"waiting/delivery={batch_index}"):
                source.rename(
                    f"waiting/delivery={batch_index}", f"arrived/delivery={batch_index}"
                )

    def run(self, job: StreamJob) -> DataFrame:
        """Run the job over all batches, restarting it between them, and return its result."""
        for batch_index in range(self._deliveries):
            self.deliver(batch_index)
            job.catch_up()
        return job.result()

    def _by_day_of_arrival(self, events: DataFrame) -> Column:
        first_day, last_day = events.agg(
            F.min("folder_date"), F.max("folder_date")
        ).first()
        if first_day is None:
            return lit(0)
        day_offset = datediff(
            coalesce(utc_date("stored_at"), "folder_date"), lit(first_day)
        )
        batch_index = floor(
            day_offset * self._deliveries / ((last_day - first_day).days + 1)
        )
        return least(greatest(batch_index, lit(0)), lit(self._deliveries - 1))

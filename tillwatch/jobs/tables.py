"""Convert JSON histories into the Parquet tables that queries read from a data directory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.events import KINDS, EventKind
from tillwatch.session import map_concurrently
from tillwatch.sources.files import parse_file_events
from tillwatch.sources.tables import load_files
from tillwatch.storage import replacing


def build_tables(files: DataFrame, data_dir: str) -> None:
    """Overwrite the ``_files`` and ``_history`` tables of both event kinds from ``files``."""
    spark = files.sparkSession
    with replacing(spark, data_dir) as staging:

        def write_tables(kind: EventKind) -> None:
            kind_files = files.where(col("kind") == kind.name).hint(
                "rebalance", "folder_date"
            )
            file_contents = kind_files.select("file_path", "modified_at", "file_text")
            file_contents.write.parquet(f"{staging.path}/{kind.name}_files.parquet")
            events = parse_file_events(load_files(spark, staging.path, kind), kind)
            history = events.select(*kind.table_columns)
            history.write.parquet(f"{staging.path}/{kind.name}_history.parquet")

        map_concurrently(spark, write_tables, KINDS)

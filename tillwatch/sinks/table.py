"""A versioned Parquet table with atomic commits, so jobs can be safely stopped and restarted."""

import json
from collections import deque
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    shiftright,
    unix_date,
)
from pyspark.sql.types import StructType

from tillwatch.storage import Folder, IterationState, unique_name

REMOVED = "_removed"
# In a table without a key, a partition is compacted only once it has this many fragments.
MAX_PIECES = 16
# A reader may lag this many versions behind a running job before its files are deleted.
KEPT_VERSIONS = 8

# Commit markers are bucketed into subfolders to keep finding the latest fast in a long-lived table.
_MARKERS_PER_BUCKET = 256
_PARTITION_COLUMN = "_part"
_MANIFEST_FILE = "_listing.json"

# Maps each partition to the version folders that hold its rows.
Manifest = dict[int, list[str]]


def id_range_partitions(
    column: str, ids_per_range: int = 1 << 22, num_partitions: int = 1 << 14
) -> Column:
    """Partition by id range. Ids increase over time, so an event batch touches few partitions."""
    range_index = shiftright(coalesce(column, lit(0)), ids_per_range.bit_length() - 1)
    return pmod(range_index, lit(num_partitions))


def day_partitions(date: Column | str = "folder_date") -> Column:
    """Partition by day. Rows with a null date go to the 1970-01-01 partition."""
    return coalesce(unix_date(date), lit(0))


class VersionedTable:
    """A partitioned table whose updates read and write only the affected partitions.

    Each update writes a new folder with those partitions and a manifest of all partitions. It is
    committed once its marker exists in ``_commits``: an interrupted write is never visible, and an
    already committed version is skipped. A table without a ``key`` is append-only. The table
    assumes a single writer, which deletes only superseded files that it wrote itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
        partition: Column | None = None,
    ):
        """Open the table. With a ``schema``, it can be read before its first update.

        ``partition`` maps each row to an integer partition id. Without it the table has a single
        partition, which only suits small tables with one row per day or hour.
        """
        self.path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._key = list(key)
        self._partition = (lit(0) if partition is None else partition).cast("bigint")
        self._folder = Folder(spark, path)
        self._changes = IterationState(spark)
        self._own_pieces: set[str] = set()
        self._superseded: deque[set[str]] = deque()

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first commit."""
        latest_folder = self._newest_folder()
        return int(latest_folder.partition("-")[0]) if latest_folder else -1

    def exists(self) -> bool:
        return self.version >= 0

    def partitions_of(
        self, df: DataFrame, observation: Observation | None = None
    ) -> set[int]:
        """Return the partition ids of ``df``, from ``observation`` if given, else by a scan."""
        if observation is not None:
            return set(observation.get[_PARTITION_COLUMN])
        return {part for (part,) in df.select(self._partition).distinct().collect()}

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the latest snapshot of the whole table or of the given partitions."""
        manifest = self._listing()
        if self._schema is None:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        fragments = _partition_paths(
            manifest, manifest if partitions is None else partitions
        )
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.format("parquet").load(
            [f"{self.path}/{fragment}" for fragment in sorted(fragments)]
        )

    def update(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert rows by key and partition, or append them if the table has no key.

        A row with a true ``REMOVED`` column is a tombstone that deletes its key. Returns False
        without writing if the version is already committed, and True otherwise.
        """
        if version is not None and version <= self.version:
            return False
        manifest = self._listing()
        self._schema = self._schema or df.drop(REMOVED).schema
        if not self._key:
            fragmented_parts = {
                part for part, folders in manifest.items() if len(folders) >= MAX_PIECES
            }
            self._commit(
                self.read(fragmented_parts).unionByName(df), fragmented_parts, version
            )
            return True
        observation = Observation()
        parts = collect_set(self._partition).alias(_PARTITION_COLUMN)
        changes = self._changes.save(df.observe(observation, parts))
        affected_parts = self.partitions_of(changes, observation)
        existing = self.read(affected_parts)
        # Spark would read and shuffle the changed keys even if there is nothing to replace.
        if affected_parts & manifest.keys():
            join_condition = [
                expr(f"stored.{name} <=> changed.{name}") for name in self._key
            ]
            existing = existing.alias("stored").join(
                changes.alias("changed"), join_condition, "anti"
            )
        upserts = changes.where(~col(REMOVED)) if REMOVED in df.columns else changes
        self._commit(
            existing.unionByName(upserts.drop(REMOVED)), affected_parts, version
        )
        return True

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Overwrite the whole table, unless the version is already committed."""
        if version is not None and version <= self.version:
            return False
        self._schema = self._schema or df.schema
        self._commit(df, set(self._listing()), version)
        return True

    def _commit(
        self, df: DataFrame, replaced_parts: set[int], version: int | None
    ) -> None:
        version = self.version + 1 if version is None else version
        folder = unique_name(f"{version:010}")
        old_manifest = self._listing()
        rebalanced = df.withColumn(_PARTITION_COLUMN, self._partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        part_dirs = [
            name
            for name in self._folder.names(folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        manifest = {
            part: folders
            for part, folders in old_manifest.items()
            if part not in replaced_parts
        }
        for part in (int(name.partition("=")[2]) for name in part_dirs):
            manifest[part] = [*manifest.get(part, ()), folder]
        metadata = {"schema": self._schema.jsonValue(), "partitions": manifest}
        self._folder.write(f"{folder}/{_MANIFEST_FILE}", json.dumps(metadata).encode())
        self._folder.touch(f"_commits/{version // _MARKERS_PER_BUCKET:010}/{folder}")

        self._own_pieces |= {f"{folder}/{name}" for name in part_dirs}
        self._superseded.append(
            _partition_paths(old_manifest, replaced_parts) & self._own_pieces
        )
        if len(self._superseded) > KEPT_VERSIONS:
            for fragment in self._superseded.popleft():
                self._own_pieces.remove(fragment)
                self._folder.discard_own(fragment)

    def _newest_folder(self) -> str | None:
        for bucket in reversed(self._folder.names("_commits")):
            if markers := self._folder.names(f"_commits/{bucket}"):
                return markers[-1]
        return None

    def _listing(self) -> Manifest:
        if not (latest_folder := self._newest_folder()):
            return {}
        metadata = json.loads(self._folder.read(f"{latest_folder}/{_MANIFEST_FILE}"))
        self._schema = self._schema or StructType.fromJson(metadata["schema"])
        return {int(part): folders for part, folders in metadata["partitions"].items()}


def _partition_paths(manifest: Manifest, partitions: Iterable[int]) -> set[str]:
    return {
        f"{folder}/{_PARTITION_COLUMN}={part}"
        for part in partitions
        for folder in manifest.get(part, ())
    }

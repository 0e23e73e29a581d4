"""Hadoop file system helpers and scratch storage that survives executor loss."""

import contextlib
import datetime
import functools
import tempfile
import uuid
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """Wrapper for the Hadoop FileSystem operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._locate()).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in this folder or a subfolder, or [] if it is missing."""
        entries = (
            self._files.listStatus(self._locate(name)) if self.exists(name) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._locate(name))

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._locate(name), False).close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with contextlib.closing(self._files.create(self._locate(name), False)) as file:
            file.write(content)

    def read(self, name: str) -> bytes:
        """Read a small file fully into memory."""
        with contextlib.closing(self._files.open(self._locate(name))) as file:
            return bytes(file.readAllBytes())

    def files(self, name: str = "") -> list[str]:
        """Recursively list the data files in a subfolder, as paths relative to this folder."""
        paths = []
        for entry in (
            self._files.listStatus(self._locate(name)) if self.exists(name) else []
        ):
            relative_path = f"{name}/{entry.getPath().getName()}".lstrip("/")
            if entry.isDirectory():
                paths += self.files(relative_path)
            elif not relative_path.rpartition("/")[2].startswith(("_", ".")):
                paths.append(relative_path)
        return sorted(paths)

    def rename(self, name: str, new_name: str, into: "Folder | None" = None) -> None:
        """Rename or move an entry within the same file system, failing if the target exists."""
        target = (into or self)._locate(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._locate(name), target
        ):
            raise OSError(
                f"could not move {name} in {self.path} to {target.toString()}"
            )

    def discard_own(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on uniquely named ones the caller created."""
        self._files.delete(self._locate(name), True)


@contextlib.contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[Folder]:
    """Yield a staging folder whose entries replace same-named entries under ``path`` on exit.

    If the block or the swap fails, the previous output stays in place. Replaced entries are never
    deleted; they are moved to ``backup_path``, outside the output folder.
    """
    output = Folder(spark, path)
    staging_name = unique_name("_draft")
    staging = Folder(spark, f"{output.path}/{staging_name}/new")
    now = datetime.datetime.now(datetime.UTC)
    backup = Folder(
        spark, unique_name(f"{backup_path(spark, path)}/{now:%Y%m%dT%H%M%S}")
    )
    try:
        yield staging
        with contextlib.ExitStack() as rollback:
            for entry in staging.names():
                if output.exists(entry):
                    output.rename(entry, entry, into=backup)
                    rollback.callback(backup.rename, entry, entry, into=output)
                staging.rename(entry, entry, into=output)
                rollback.callback(output.rename, entry, entry, into=staging)
            rollback.pop_all()
    finally:
        output.discard_own(staging_name)


def backup_path(spark: SparkSession, path: str) -> str:
    """Return the backup location for replaced output: a sibling folder that readers ignore."""
    folder = Folder(spark, Folder(spark, path).uri)._locate()
    parent = folder.getParent() or folder
    return f"{parent.toString().rstrip('/')}/_replaced-{folder.getName().replace('=', '-')}"


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until the application exits."""
    return f"{_run_folder(spark, _shared_root(spark)).path}/{unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, freezes non-deterministic results, and gives Spark accurate size
    statistics for choosing a join strategy.
    """
    return _write_and_read(df, scratch_path(df.sparkSession, "table"))


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, then clean up its upstream shuffle files.

    Spark would otherwise keep them until the next garbage collection, so shuffle files from
    successive steps would accumulate on disk.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_path(df.sparkSession, "checkpoints"))
    checkpointed = df.checkpoint()
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


class IterationState:
    """Materializes the state of each loop iteration, keeping only the latest on disk."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, scratch_path(spark, "loop"))
        self._step = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize the next state, invalidating the previously returned DataFrame."""
        materialized = _write_and_read(df, f"{self._folder.path}/{self._step + 1}")
        self._folder.discard_own(str(self._step))
        self._step += 1
        return materialized

    def discard(self) -> None:
        """Delete the latest state, invalidating its DataFrame."""
        self._folder.discard_own(str(self._step))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


@functools.cache
def _run_folder(spark: SparkSession, root: str) -> Folder:
    """Return this application's folder under ``root``. Only that folder is deleted on exit."""
    folder = Folder(spark, f"{root.rstrip('/')}/tillwatch-{uuid.uuid4().hex}")
    folder.create()
    folder._files.deleteOnExit(folder._locate())
    return folder

"""Manage folders and materialize intermediate results on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Spark reports an unknown size as Long.MaxValue, or as a fraction of it.
_UNKNOWN_SIZE = 2**56

_temp_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "short_lived", default=None
)


@dataclass(frozen=True)
class Folder:
    """A path on any file system that Spark can write to."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def new_child(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subfolder."""
        return ManagedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._file_system.createNewFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names visible to Spark, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def move_to(self, target: Folder) -> Self:
        """Move this folder to ``target``, which must not exist, and return the moved folder."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")
        return type(self)(self.spark, target.path)

    def count(self, pattern: str) -> int:
        """Count the paths under this folder that match a glob pattern."""
        return len(self._file_system.globStatus((self / pattern)._hadoop_path))

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Folder):
    """A folder allocated by this run with ``new_child``. Only managed folders can be deleted."""

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


def create_workspace(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a unique working folder under the cluster's shared checkpoint directory."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="echoless-"))
        root = spark.sparkContext.getCheckpointDir()
    return Folder(spark, root).new_child(prefix)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def stash(rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Materialize the rows to Parquet, kept by default until application exit, and read them back.

    This truncates the lineage in a way that tolerates executor loss. It also gives Spark accurate
    size statistics, so a join broadcasts the result if and only if it is small enough.
    """
    return _materialize_to_parquet(_temp_folders.get(), rows, partition_by)


@contextmanager
def short_lived_stashes() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete this context's ``stash`` output on exit, so streams don't accumulate temporary files.

    Yields a variant of ``stash`` for results that must outlive the context.
    """
    folders: list[ManagedFolder] = []
    stash_in_outer_scope = partial(_materialize_to_parquet, _temp_folders.get())
    token = _temp_folders.set(folders)
    try:
        yield stash_in_outer_scope
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def _materialize_to_parquet(
    short_lived: list[ManagedFolder] | None,
    rows: DataFrame,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    folder = create_workspace(rows.sparkSession, "stash")
    rows.write.partitionBy(*partition_by).parquet(folder.path)
    if short_lived is not None:
        short_lived.append(folder)
    else:
        folder.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def estimate_input_bytes(rows: DataFrame) -> int | None:
    """Estimate the DataFrame's total input size from plan statistics, or return None if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    return input_bytes if input_bytes < _UNKNOWN_SIZE else None

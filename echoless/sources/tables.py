"""Parquet tables with exactly-once batch writes.

Each batch is written to a hidden staging directory and committed by renaming it, so readers never
see a partial batch and retries after a crash are idempotent. Like streaming checkpoints, this
requires a file system with atomic renames.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from echoless.sources.folders import Folder, ManagedFolder, estimate_input_bytes
from echoless.sources.key_ranges import range_partition_and_sort

# Batch ID for rows that exist before a stream's first batch.
BEFORE_FIRST_BATCH = -1

# A ``MergeTable`` up to this size is fully rewritten on every batch.
REWRITE_BYTES = 256 * 1024 * 1024
_MAX_PENDING_BATCHES = 100

_MAINTENANCE = "upkeep"
_writer: ContextVar[str] = ContextVar("writer", default="main")


@contextmanager
def writing_as(writer: str) -> Iterator[None]:
    """Scope the IDs of batches appended within this context to ``writer``."""
    token = _writer.set(writer)
    try:
        yield
    finally:
        _writer.reset(token)


class _BatchFolders:
    def __init__(self, folder: Folder, sort_key: Sequence[str] = ()):
        self.folder = folder
        self.sort_key = sort_key
        self._schema: StructType | None = None

    def batches(self) -> list[int]:
        return _list_batch_ids(self._home)

    def next_batch(self) -> int:
        return max(self.batches(), default=BEFORE_FIRST_BATCH) + 1

    def read_batches(self, *batches: int) -> DataFrame:
        return self._read(*(self._home / f"batch={batch}" for batch in batches))

    @property
    def _home(self) -> Folder:
        return self.folder

    def _read(self, *folders: Folder, schema: StructType | None = None) -> DataFrame:
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        if schema := schema or self._schema:
            reader = reader.schema(schema)
        return reader.parquet(*(folder.path for folder in folders))

    def _commit(
        self,
        rows: DataFrame,
        batch: int,
        markers: Sequence[str] = (),
        is_sorted: bool = False,
    ) -> ManagedFolder | None:
        """Commit the rows and empty marker files to a new folder; return None if it exists."""
        self._schema = rows.schema
        target_dir = self._home / f"batch={batch}"
        if target_dir.exists():
            return None
        if self.sort_key and not is_sorted:
            rows = rows.sortWithinPartitions(*self.sort_key)
        staging_dir = self._home.new_child(".pending")
        try:
            rows.write.parquet(staging_dir.path)
            for marker in markers:
                (staging_dir / marker).touch()
            return staging_dir.move_to(target_dir)
        except Exception:
            staging_dir.remove()
            raise


class AppendTable(_BatchFolders):
    """An append-only table with one subfolder per writer and batch, in files sorted by ``sort_key``.

    Each stream has its own writer ID, stored in its checkpoint, so streams can share a table.
    """

    def __init__(self, folder: Folder, sort_key: Sequence[str] = ()):
        super().__init__(folder, sort_key)
        self._written: dict[tuple[str, int], ManagedFolder] = {}

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append a batch, creating the table if needed. Idempotent per writer and batch ID."""
        if not _is_batch_in_ranges(self._replaced(), _writer.get(), batch):
            self._add(rows, batch)

    def append_next(self, rows: DataFrame) -> None:
        """Append the rows under the next batch ID, for jobs without batch IDs of their own."""
        if not self._add(rows, self.next_batch()):
            raise OSError(f"another job is appending to {self.folder.path}")

    def append_clustered(self, rows: DataFrame, salt: Column | None = None) -> None:
        """Append a batch range-partitioned by the sort key, so lookups can skip most files.

        ``salt`` lets the rows of a hot key span multiple files.
        """
        salt_cols = [] if salt is None else [salt]
        self.append_next(rows.repartitionByRange(*self.sort_key, *salt_cols))

    def next_batch(self) -> int:
        next_ids = (
            last + 1 for writer, _, last in self._replaced() if writer == _writer.get()
        )
        return max([super().next_batch(), *next_ids])

    def batch_count(self) -> int:
        """Return the number of stored batches across all writers."""
        return self.folder.count("writer=*/batch=*")

    def recluster(self, file_bytes: int = 128 * 1024 * 1024) -> list[str]:
        """Compact all batches into files of about ``file_bytes``, range-partitioned by sort key.

        The compacted batch records which batches it replaces, so ``read`` always sees each row once
        and a replaced batch can't be appended again. Replaced batches written by this instance are
        deleted. The paths of the rest are returned for their owner to clean up.
        """
        active_batches = self._current()
        if all(writer == _MAINTENANCE for writer, _ in active_batches):
            return []
        rows = self._read(*active_batches.values())
        num_files = max(1, math.ceil(estimate_input_bytes(rows) / file_bytes))
        ranges = _merge_ranges(
            [*self._replaced(), *((writer, n, n) for writer, n in active_batches)]
        )
        with writing_as(_MAINTENANCE):
            clustered_df = range_partition_and_sort(
                rows, num_files, self.sort_key, F.col("_metadata.row_index")
            )
            markers = [
                f"_replaces/{writer},{first},{last}" for writer, first, last in ranges
            ]
            if not self._add(clustered_df, self.next_batch(), markers, is_sorted=True):
                raise OSError(f"another job is merging {self.folder.path}")
        for batch_key in active_batches.keys() & self._written.keys():
            self._written.pop(batch_key).remove()
            del active_batches[batch_key]
        return [folder.path for folder in active_batches.values()]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all rows. Columns in ``schema`` that are missing from a file are read as null."""
        folders = self._current().values() if self._replaced() else [self.folder]
        return self._read(*folders, schema=schema)

    def read_with_batch(self) -> DataFrame:
        """Read all rows, including the ``writer`` and ``batch`` partition columns."""
        reader = self.folder.spark.read.option("basePath", self.folder.path)
        return reader.parquet(*(folder.path for folder in self._current().values()))

    @property
    def _home(self) -> Folder:
        return self.folder / f"writer={_writer.get()}"

    def _add(
        self,
        rows: DataFrame,
        batch: int,
        markers: Sequence[str] = (),
        is_sorted: bool = False,
    ) -> bool:
        if folder := self._commit(rows, batch, markers, is_sorted):
            self._written[_writer.get(), batch] = folder
        return folder is not None

    def _replaced(self) -> list[tuple[str, int, int]]:
        """Return the compacted batch IDs as inclusive ``(writer, first, last)`` ranges."""
        compaction_dir = self.folder / f"writer={_MAINTENANCE}"
        latest = _list_batch_ids(compaction_dir)[-1:]
        markers = (
            m.split(",")
            for n in latest
            for m in (compaction_dir / f"batch={n}/_replaces").names()
        )
        return [(writer, int(first), int(last)) for writer, first, last in markers]

    def _current(self) -> dict[tuple[str, int], Folder]:
        compacted_ranges = self._replaced()
        return {
            (writer, batch): self.folder / f"writer={writer}/batch={batch}"
            for writer in (name.removeprefix("writer=") for name in self.folder.names())
            for batch in _list_batch_ids(self.folder / f"writer={writer}")
            if not _is_batch_in_ranges(compacted_ranges, writer, batch)
        }


class SnapshotTable(_BatchFolders):
    """A table with one full snapshot per batch; a failed write leaves the previous one intact.

    An instance retains the latest two snapshots it wrote: one for reads, and one for replaying the
    last batch. It never deletes snapshots it didn't write. Only a single writer is supported.
    """

    def __init__(self, folder: Folder, sort_key: Sequence[str] = ()):
        super().__init__(folder, sort_key)
        self._written: list[ManagedFolder] = []

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Write the snapshot for ``batch``. A replayed batch is ignored."""
        if snapshot_dir := self._commit(rows, batch):
            self._written.append(snapshot_dir)
        if len(self._written) > 2:
            self._written.pop(0).remove()

    def before(self, batch: int) -> DataFrame | None:
        """Return the latest snapshot before ``batch``, or None if there is none."""
        previous_ids = [batch_id for batch_id in self.batches() if batch_id < batch]
        return self.read_batches(previous_ids[-1]) if previous_ids else None

    def with_earlier(self, rows: DataFrame, batch: int) -> DataFrame:
        """Union ``rows`` with the latest snapshot before ``batch``, if any."""
        previous_df = self.before(batch)
        return rows if previous_df is None else rows.unionByName(previous_df)

    def read(self) -> DataFrame:
        latest_df = self.before(self.next_batch())
        if latest_df is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return latest_df


class MergeTable:
    """A table that aggregates its input with ``combine``, e.g. into sums or the latest row per key.

    Rewriting a large table on every batch would take quadratic time. Its batches are instead stored
    as pending deltas and merged on read until their total size reaches that of the base table.
    """

    def __init__(
        self,
        folder: Folder,
        combine: Callable[[DataFrame], DataFrame],
        sort_key: Sequence[str] = (),
    ):
        self._combine = combine
        self._merged = SnapshotTable(folder / "merged", sort_key)
        self._waiting = _BatchFolders(folder / "waiting", sort_key)
        self._written: dict[int, ManagedFolder] = {}

    def next_batch(self) -> int:
        return max(self._merged.next_batch(), self._waiting.next_batch())

    def merge(self, rows: DataFrame, batch: int) -> None:
        """Merge a batch atomically. A replayed batch is ignored."""
        if batch < self.next_batch():
            return
        stored_dfs = self._stored_parts()
        sizes = [estimate_input_bytes(df) for df in stored_dfs]
        base_bytes = sum(sizes[:1])
        pending_bytes = sum(sizes[1:])
        below_pending_limit = len(self._waiting_batches()) < _MAX_PENDING_BATCHES
        if below_pending_limit and base_bytes > max(REWRITE_BYTES, pending_bytes):
            self._written[batch] = self._waiting._commit(rows, batch)
            return
        # Deltas compacted by the previous rewrite aren't needed by any version still being read.
        for batch_id in self._written.keys() - self._waiting_batches():
            self._written.pop(batch_id).remove()
        self._merged.replace(
            self._combine(reduce(DataFrame.unionByName, stored_dfs, rows)), batch
        )

    def read(self) -> DataFrame:
        if not self._waiting_batches():
            return self._merged.read()
        return self._combine(reduce(DataFrame.unionByName, self._stored_parts()))

    def _waiting_batches(self) -> list[int]:
        first_pending_id = self._merged.next_batch()
        return [batch for batch in self._waiting.batches() if batch >= first_pending_id]

    def _stored_parts(self) -> list[DataFrame]:
        """Return the base table and the pending deltas, omitting whichever doesn't exist."""
        base_dfs = [self._merged.read()] if self._merged.batches() else []
        pending_ids = self._waiting_batches()
        return (
            [*base_dfs, self._waiting.read_batches(*pending_ids)]
            if pending_ids
            else base_dfs
        )


def _list_batch_ids(folder: Folder) -> list[int]:
    return sorted(int(name.removeprefix("batch=")) for name in folder.names())


def _is_batch_in_ranges(
    ranges: Sequence[tuple[str, int, int]], writer: str, batch: int
) -> bool:
    return any(
        name == writer and first <= batch <= last for name, first, last in ranges
    )


def _merge_ranges(ranges: Sequence[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    merged: list[tuple[str, int, int]] = []
    for writer, first, last in sorted(ranges):
        if merged and (merged[-1][0], merged[-1][2] + 1) == (writer, first):
            first = merged.pop()[1]
        merged.append((writer, first, last))
    return merged

"""Deduplicate across batches using record timestamps.

Open windows are stored in a table rather than in Spark's state store. A stateful operator would
send all of a key's rows in a batch to one task; instead, each batch goes through ``deduplicate``,
which splits hot keys. Streaming and scheduled batch jobs share the state table, so either can
resume from the other, and neither the TTL nor the parallelism is fixed by a checkpoint.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime, time, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echoless.functions.times import plus_millis
from echoless.operators.dedup import (
    DedupRule,
    deduplicate,
    open_windows,
    find_suppressed_rows,
)
from echoless.operators.quarantine import filter_valid_rows, dead_letters
from echoless.session import coalesce_cached_partitions
from echoless.sources.folders import Folder, short_lived_stashes
from echoless.sources.tables import AppendTable, SnapshotTable, writing_as
from echoless.streaming.delivery import (
    BatchHandler,
    cached,
    run_concurrently,
    start_batches,
    writer_id,
)
from echoless.streaming.partition_clock import PartitionWatermark

# Parses the raw rows of a micro-batch into records.
Ingest = Callable[[DataFrame], DataFrame]


class RollingDedup:
    """Deduplicates consecutive batches by ``rule`` and writes the output to ``sinks`` immediately.

    A late record is dropped only if it is less than one TTL from a retained record. A window is
    evicted when the slowest partition seen so far has passed its end by ``grace_ms``, whether or
    not its key recurs. State is therefore bounded by the keys seen in one TTL plus the maximum lag.
    """

    def __init__(
        self, rule: DedupRule, work_dir: Folder, *sinks: BatchHandler, grace_ms: int = 0
    ):
        self.rule = rule
        self.windows = SnapshotTable(work_dir / "open_windows")
        self.quarantine = AppendTable(work_dir / "quarantine")
        self._clock = PartitionWatermark(work_dir, rule.clock)
        self._work = work_dir
        self._sinks = sinks
        self._grace_ms = grace_ms

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        ingest: Ingest = lambda df: df,
    ) -> StreamingQuery:
        """Start the streaming query. Rejected messages are written to ``quarantine``."""
        return start_batches(
            stream,
            lambda df, batch: self._handle(ingest(df), batch),
            self._work,
            interval,
        )

    def process(
        self,
        df: DataFrame,
        batch: int,
        now: Column | datetime | None = None,
        total: int | None = None,
    ) -> None:
        """Process a batch of about ``total`` rows. If set, ``now`` overrides the watermark."""
        previous_windows = self.windows.before(batch)
        watermark = self._clock.advance(df, batch) if now is None else F.lit(now)
        deduped_df = deduplicate(df, self.rule, previous_windows, total)
        as_of = plus_millis(watermark, -self._grace_ms)
        self._deliver(
            deduped_df,
            open_windows(deduped_df, self.rule, as_of, previous_windows),
            batch,
        )

    def expire(self, now: Column) -> None:
        """Evict windows that have expired by ``now``. Call only when no more input will arrive."""
        active_windows = self.windows.read().filter(F.col("expires_at") > now)
        self.windows.replace(active_windows, self.windows.next_batch())

    def _handle(self, df: DataFrame, batch: int, now: Column | None = None) -> None:
        with cached(df):
            process = partial(self.process, batch=batch, now=now, total=df.count())
            if "reason" in df.columns:
                write_dead_letters = partial(
                    self.quarantine.append, dead_letters(df), batch
                )
                run_concurrently(
                    df.sparkSession,
                    [write_dead_letters, partial(process, filter_valid_rows(df))],
                )
            else:
                process(df)

    def _deliver(self, deduped_df: DataFrame, windows: DataFrame, batch: int) -> None:
        """Save the windows, which materializes ``deduped_df`` once, then write it to all sinks."""
        spark = deduped_df.sparkSession
        with coalesce_cached_partitions(spark), cached(deduped_df):
            self.windows.replace(windows, batch)
            run_concurrently(
                spark, [partial(sink, deduped_df, batch) for sink in self._sinks]
            )


class AlignedDedup(RollingDedup):
    """Buffers records until all ``partitions`` have advanced past their timestamps.

    Each partition must be ordered by time. The output then matches that of globally ordered input
    regardless of partition lag, and latency is determined by the slowest partition.
    """

    def __init__(
        self, rule: DedupRule, work_dir: Folder, *sinks: BatchHandler, partitions: int
    ):
        super().__init__(rule, work_dir, *sinks)
        self.undecided = SnapshotTable(work_dir / "undecided")
        self._clock = PartitionWatermark(work_dir, rule.clock, partitions)

    def process(
        self,
        df: DataFrame,
        batch: int,
        now: Column | datetime | None = None,
        total: int | None = None,
    ) -> None:
        now = self._clock.advance(df, batch) if now is None else F.lit(now)
        pending_df = self.undecided.with_earlier(df, batch)
        is_ready = (F.col(self.rule.clock) < now).eqNullSafe(True)
        super().process(pending_df.filter(is_ready), batch, now)
        self.undecided.replace(pending_df.filter(~is_ready), batch)

    def close(self) -> None:
        """Deduplicate and flush buffered records. Call only when no more input will arrive."""
        if self.undecided.batches():
            batch = self.undecided.next_batch()
            pending_df = self.undecided.read()
            with writing_as(writer_id(self._work)), short_lived_stashes():
                super().process(
                    pending_df,
                    batch,
                    pending_df.select(F.max(self.rule.clock)).scalar(),
                )
            self.undecided.replace(pending_df.filter("false"), batch)


class DailyDedup:
    """``RollingDedup`` as a scheduled job with one run per UTC day. Days must be run in order."""

    _LOG_SCHEMA = (
        "run_day date, records bigint, survivors bigint, dropped_by_carried bigint, "
        "open_windows bigint"
    )

    def __init__(self, rule: DedupRule, work_dir: Folder):
        self.survivors = AppendTable(work_dir / "survivors")
        self._dedup = RollingDedup(rule, work_dir, self.survivors.append)
        self._log = AppendTable(work_dir / "runs")

    def run(self, df: DataFrame, day: date) -> None:
        """Deduplicate one day of rows. Rerunning the latest day is idempotent."""
        batch = int(f"{day:%Y%m%d}")
        windows = self._dedup.windows
        if batch + 1 < windows.next_batch():
            raise ValueError(f"a day after {day} has been run already")
        day_end = datetime.combine(day + timedelta(days=1), time(), UTC)
        self._dedup.process(df, batch, now=day_end)

        previous_windows = windows.before(batch)
        suppressed_df = df.filter("false")
        if previous_windows is not None:
            suppressed_df = find_suppressed_rows(df, self._dedup.rule, previous_windows)
        metric_dfs = {
            "records": df,
            "survivors": self.survivors.read_batches(batch),
            "dropped_by_carried": suppressed_df,
            "open_windows": windows.read(),
        }
        label_dfs = (
            metric_df.select(F.lit(name).alias("label"))
            for name, metric_df in metric_dfs.items()
        )
        counts = (F.count_if(F.col("label") == name).alias(name) for name in metric_dfs)
        log_entry = reduce(DataFrame.union, label_dfs).agg(
            F.lit(day).alias("run_day"), *counts
        )
        self._log.append(log_entry, batch)

    def read_log(self) -> DataFrame:
        """Return per-run counts of input, output, rows dropped by prior state, and open windows."""
        if not self._log.batches():
            return self._log.folder.spark.createDataFrame([], self._LOG_SCHEMA)
        return self._log.read()

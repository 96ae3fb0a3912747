"""Streaming feed monitors for retry bursts, unmatched records, late events and heavy hitters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echoless.functions.times import MINUTE_MS, period_number, plus_millis
from echoless.model import FEED_POSITION, MESSAGE_COLUMNS
from echoless.operators.ingest import with_event_time
from echoless.operators.mirrors import find_unmatched_records
from echoless.operators.sketches import (
    frequent_keys,
    key_counts,
    merge_frequency_summaries,
)
from echoless.operators.skew import with_running_aggregate
from echoless.sources.folders import Folder
from echoless.sources.tables import AppendTable, SnapshotTable
from echoless.streaming.delivery import (
    fan_out_parallel,
    fan_out_sequential,
    start_batches,
)
from echoless.streaming.partition_clock import PartitionWatermark

_OFFSETS_PER_BLOCK = 65_536


class RetryBurstMonitor:
    """Detects per-key sessions of at least ``min_records`` records with gaps of at most ``gap_ms``.

    Open sessions are kept in a state table. They are emitted and evicted only once the slowest
    partition has passed them, so lag never drops a record. Set ``partitions`` to the partition count
    if any partition may start late. Each burst includes its record count for ``counted_feed``.
    """

    def __init__(
        self,
        work_dir: Folder,
        counted_feed: str,
        gap_ms: int = MINUTE_MS,
        min_records: int = 3,
        partitions: int = 1,
    ):
        self.bursts = AppendTable(work_dir / "bursts")
        self.open_runs = SnapshotTable(work_dir / "open_runs")
        self._clock = PartitionWatermark(work_dir, partitions=partitions)
        self._work = work_dir
        self._counted_feed = counted_feed
        self._gap_ms = gap_ms
        self._is_burst = F.col("records") >= min_records

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        keyed_df = records.select(*FEED_POSITION, "record_key", "arrival_time")
        return start_batches(
            keyed_df, fan_out_sequential(self._process), self._work, interval
        )

    def close(self) -> None:
        """Flush open bursts. Call only when no more input will arrive."""
        batch = self.open_runs.next_batch()
        sessions_df = self.open_runs.read()
        self.bursts.append(sessions_df.filter(self._is_burst), batch)
        self.open_runs.replace(sessions_df.filter("false"), batch)

    def _process(self, records: DataFrame, batch: int) -> None:
        watermark = self._clock.advance(records, batch)
        is_closed = (plus_millis("ended_at", self._gap_ms) < watermark).eqNullSafe(True)
        fan_out_sequential(
            lambda df, batch: self.bursts.append(
                df.filter(is_closed & self._is_burst), batch
            ),
            lambda df, batch: self.open_runs.replace(df.filter(~is_closed), batch),
        )(self._runs(records, batch), batch)

    def _runs(self, records: DataFrame, batch: int) -> DataFrame:
        """Sessionize records, pre-aggregating by ``gap_ms`` time bucket to reduce hot-key skew."""
        feed_count_col = f"{self._counted_feed}_records"
        new_sessions_df = records.select(
            "record_key",
            *(F.col("arrival_time").alias(name) for name in ("started_at", "ended_at")),
            F.lit(1).cast("bigint").alias("records"),
            (F.col("feed") == self._counted_feed).cast("bigint").alias(feed_count_col),
        )
        agg_exprs = [
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        ]
        agg_exprs += [F.sum(name).alias(name) for name in ("records", feed_count_col)]
        key_window = Window.partitionBy("record_key").orderBy("started_at")
        previous_end = F.max("ended_at").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self.open_runs.with_earlier(new_sessions_df, batch)
            .groupBy("record_key", period_number("started_at", self._gap_ms))
            .agg(*agg_exprs)
            .withColumn(
                "after_gap",
                F.col("started_at") > plus_millis(previous_end, self._gap_ms),
            )
            .withColumn("run", F.count_if("after_gap").over(key_window))
            .groupBy("record_key", "run")
            .agg(*agg_exprs)
            .drop("run")
        )


class UnmatchedRecordMonitor:
    """Detects records with no matching key on the other feed within +/- ``tolerance_ms``.

    State holds only records that the slowest partition could still match. Each is stored as a match
    candidate for later batches, and again as ``waiting`` if it is still unmatched. Set
    ``partitions`` to the total partition count of both feeds if any partition may start late.
    """

    def __init__(
        self, work_dir: Folder, tolerance_ms: int = MINUTE_MS, partitions: int = 1
    ):
        self.findings = AppendTable(work_dir / "unmirrored")
        self.recent = SnapshotTable(work_dir / "recent")
        self._clock = PartitionWatermark(work_dir, partitions=partitions)
        self._work = work_dir
        self._reach_ms = tolerance_ms

    def start(
        self, left_df: DataFrame, right_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Monitor two record streams. Each partition must be ordered by arrival time."""
        records = left_df.unionByName(right_df).select(
            *FEED_POSITION, "record_key", "arrival_time"
        )
        return start_batches(
            records, fan_out_parallel(self._process), self._work, interval
        )

    def close(self) -> None:
        """Report pending records as unmatched. Call only when no more input will arrive."""
        batch = self.recent.next_batch()
        state_df = self.recent.read()
        self.findings.append(state_df.filter("waiting").drop("waiting"), batch)
        self.recent.replace(state_df.filter("false"), batch)

    def _process(self, records: DataFrame, batch: int) -> None:
        def union_with_state(waiting: bool) -> DataFrame:
            flagged_df = records.withColumn("waiting", F.lit(waiting))
            return self.recent.with_earlier(flagged_df, batch).filter(
                F.col("waiting") == waiting
            )

        candidates_df = union_with_state(waiting=False)
        watermark = self._clock.advance(records, batch)
        is_expired = (
            plus_millis("arrival_time", self._reach_ms) < watermark
        ).eqNullSafe(True)

        def report_unmatched(unmatched_df: DataFrame, batch: int) -> None:
            self.findings.append(unmatched_df.filter(is_expired).drop("waiting"), batch)

        def update_state(unmatched_df: DataFrame, batch: int) -> None:
            self.recent.replace(
                unmatched_df.unionByName(candidates_df).filter(~is_expired), batch
            )

        unmatched_df = find_unmatched_records(
            union_with_state(waiting=True), candidates_df, self._reach_ms
        )
        fan_out_parallel(report_unmatched, update_state)(unmatched_df, batch)


class LateEventMonitor:
    """Splits messages by whether they lag their partition's high-water mark by over ``tolerance_ms``.

    The high-water mark is the maximum event time at lower offsets. Each event time is capped at its
    arrival time, so a producer whose clock runs ahead doesn't make every other message late.
    Messages without a parseable event time go to neither table.
    """

    def __init__(self, work_dir: Folder, tolerance_ms: int = 5 * MINUTE_MS):
        self.late = AppendTable(work_dir / "late")
        self.timely = AppendTable(work_dir / "timely")
        self.progress = SnapshotTable(work_dir / "progress")
        self._work = work_dir
        self._tolerance_ms = tolerance_ms

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Monitor a message stream. Each partition must be ordered by offset."""
        capped_event_time = F.least("event_time", "arrival_time").alias("progress")
        timestamped_df = with_event_time(messages).filter(F.isnotnull("event_time"))
        stream = timestamped_df.select(
            "feed", *MESSAGE_COLUMNS, "event_time", capped_event_time
        )
        return start_batches(
            stream, fan_out_parallel(self._split, self._advance), self._work, interval
        )

    def _split(self, messages: DataFrame, batch: int) -> None:
        state_df = self.progress.before(batch)
        if state_df is not None:
            messages = messages.unionByName(state_df, allowMissingColumns=True)
        high_water_df = with_running_aggregate(
            messages,
            keys=["feed", "partition_id"],
            order=["msg_offset"],
            name="high_water",
            combine=F.max,
            value=F.col("progress"),
            block=F.expr(f"msg_offset div {_OFFSETS_PER_BLOCK}"),
        )
        exceeds_tolerance = plus_millis("event_time", self._tolerance_ms) < F.col(
            "high_water"
        )
        is_late = exceeds_tolerance.eqNullSafe(True)
        fan_out_parallel(
            lambda df, batch: self.late.append(df.filter(is_late), batch),
            lambda df, batch: self.timely.append(df.filter(~is_late), batch),
        )(high_water_df.filter(F.isnotnull("event_time")).drop("progress"), batch)

    def _advance(self, messages: DataFrame, batch: int) -> None:
        progress_df = self.progress.with_earlier(
            messages.select(*FEED_POSITION, "progress"), batch
        )
        max_exprs = (F.max(name).alias(name) for name in ("msg_offset", "progress"))
        self.progress.replace(
            progress_df.groupBy("feed", "partition_id").agg(*max_exprs), batch
        )


class HeavyHitterMonitor:
    """Tracks the most frequent keys in each feed, using at most ``counters`` counters per feed.

    Estimates never overcount, and undercount by at most 1 / counters of the feed's record count.
    """

    def __init__(self, work_dir: Folder, counters: int = 800):
        self.summary = SnapshotTable(work_dir / "summary")
        self._work, self._counters = work_dir, counters

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        keys_df = records.select("feed", "record_key")
        return start_batches(keys_df, self._merge, self._work, interval)

    def above(self, min_share: float) -> DataFrame:
        """Return all keys with at least ``min_share`` of their feed's records.

        May include false positives within the summary's error bound.
        """
        return frequent_keys(
            self.summary.read(), "feed", "record_key", min_share - 1 / self._counters
        )

    def _merge(self, records: DataFrame, batch: int) -> None:
        counts_df = self.summary.with_earlier(
            key_counts(records, "feed", "record_key"), batch
        )
        self.summary.replace(
            merge_frequency_summaries(counts_df, "feed", "record_key", self._counters),
            batch,
        )

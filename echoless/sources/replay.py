"""Replay captured messages to the streaming jobs.

Captured rows are unordered, while a topic delivers messages in order. A replay therefore splits
the capture into segments in one distributed write and releases them one at a time to folder topics.
After each release, the job resumes from its checkpoint and reads the new data. Segment n covers the
same range in every feed, so feeds advance together. No message is added, modified or dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echoless.model import MESSAGE_COLUMNS
from echoless.operators.ingest import union_feeds
from echoless.sources.captures import MIN_TASK_BYTES
from echoless.sources.folders import estimate_input_bytes, create_workspace, stash
from echoless.sources.topics import Topic, read_from_earliest

MIN_SEGMENTS = 3
SEGMENT_BYTES_PER_CORE = 128 * 1024 * 1024
_BLOCKS_PER_SEGMENT = 50
_PARTITION_KEYS = ["feed", "topic", "partition_id"]


class Replay:
    """Stages message segments and releases them to their topics in order.

    Create an instance with a factory method and use it as a context manager. Its copy of the
    messages is deleted on exit.
    """

    def __init__(
        self, messages: DataFrame, feeds: Sequence[str], segments: int, pause: int
    ):
        """Stage messages by ``segment`` and ``feed``. A planned stop precedes segment ``pause``."""
        self._feeds, self._pause = feeds, pause
        self._folder = create_workspace(messages.sparkSession, "replay")
        num_files = _files_per_segment(messages, segments)
        file_id = F.col("segment") * num_files + F.pmod(
            F.hash("partition_id", "msg_offset"), F.lit(num_files)
        )
        (
            messages.select(*MESSAGE_COLUMNS, "segment", "feed")
            .repartitionById(segments * num_files, file_id.cast("int"))
            .write.partitionBy("segment", "feed")
            .parquet((self._folder / "waiting").path)
        )
        # Ensure a segment, even an empty one, on each side of the pause so every run has a batch.
        non_empty = {
            int(name.removeprefix("segment="))
            for name in (self._folder / "waiting").names()
        }
        for segment in {pause - 1, pause} - non_empty:
            (
                self._folder
                / f"waiting/segment={segment}/feed={feeds[0]}/empty.parquet"
            ).touch()
        self._waiting = sorted(non_empty | {pause - 1, pause})
        for feed in feeds:
            (self._folder / "topics" / feed).create()

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    @classmethod
    def in_arrival_order(
        cls,
        feeds: Mapping[str, DataFrame],
        pause_at: datetime | None = None,
        delays_ms: Mapping[str, int] | None = None,
    ) -> Replay:
        """Split by delivery time into similarly sized segments; their number scales with the data.

        Delivery time is the arrival time plus the feed's delay, if any. The replay pauses before
        the first delivery at or after ``pause_at``, or midway by default.
        """
        messages = union_feeds(feeds)
        num_segments = _segment_count(messages) - (pause_at is not None)
        delivery_ms = F.unix_millis("arrival_time")
        for feed, delay_ms in (delays_ms or {}).items():
            delivery_ms += F.when(F.col("feed") == feed, delay_ms).otherwise(0)
        probabilities = [i / num_segments for i in range(1, num_segments)]
        quantiles = messages.agg(
            F.percentile_approx(delivery_ms, probabilities, 20 * num_segments)
        ).first()[0]
        boundaries = sorted(set(quantiles or []))
        pause = len(boundaries) // 2 + 1
        if pause_at is not None:
            pause_at_ms = (
                int(pause_at.timestamp()) * 1000 + pause_at.microsecond // 1000
            )
            boundaries = sorted({*boundaries, pause_at_ms})
            pause = boundaries.index(pause_at_ms) + 1
        segmented = messages.withColumn(
            "segment", _bucket_index(delivery_ms, boundaries, 0, len(boundaries))
        )
        return cls(segmented, list(feeds), len(boundaries) + 1, pause)

    @classmethod
    def in_offset_order(cls, feeds: Mapping[str, DataFrame]) -> Replay:
        """Split each partition by offset into segments of roughly equal size.

        Messages are counted in small offset blocks, and whole blocks are assigned to segments,
        so no single task has to compute row numbers for an entire partition.
        """
        messages = union_feeds(feeds)
        avg_count = (
            messages.groupBy(*_PARTITION_KEYS).count().agg(F.avg("count")).first()[0]
            or 1
        )
        num_segments = _segment_count(messages)
        block_size = math.ceil(avg_count / num_segments / _BLOCKS_PER_SEGMENT)

        bucketed = messages.withColumn(
            "block", F.expr(f"msg_offset - pmod(msg_offset, {block_size})")
        )
        partition_window = Window.partitionBy(*_PARTITION_KEYS)
        segment_size = F.ceil(F.sum("count").over(partition_window) / num_segments)
        preceding_count = F.sum("count").over(
            partition_window.orderBy("block")
        ) - F.col("count")
        block_keys = [*_PARTITION_KEYS, "block"]
        segment = F.floor(preceding_count / segment_size).alias("segment")
        block_segments = (
            bucketed.groupBy(*block_keys).count().select(*block_keys, segment)
        )
        segmented = bucketed.join(stash(block_segments), block_keys)
        return cls(segmented, list(feeds), num_segments, pause=num_segments // 2 + 1)

    @classmethod
    def as_two_backlogs(
        cls, feeds: Mapping[str, DataFrame], pause_at: datetime
    ) -> Replay:
        """Split each partition in two after the highest offset that arrived before ``pause_at``."""
        messages = union_feeds(feeds)
        before_pause = messages.filter(F.col("arrival_time") < pause_at).groupBy(
            *_PARTITION_KEYS
        )
        max_offsets = stash(before_pause.agg(F.max("msg_offset").alias("head")))
        segment = F.when(F.col("msg_offset") <= F.col("head"), 0).otherwise(1)
        segmented = messages.join(max_offsets, _PARTITION_KEYS, "left").withColumn(
            "segment", segment
        )
        return cls(segmented, list(feeds), segments=2, pause=1)

    def topic(self, feed: str) -> Topic:
        return Topic(feed, path=(self._folder / "topics" / feed).path)

    def streams(self) -> dict[str, DataFrame]:
        """Return a streaming DataFrame of messages for each feed."""
        spark = self._folder.spark
        return {
            feed: read_from_earliest(spark, self.topic(feed)) for feed in self._feeds
        }

    def run(self, start_job: Callable[[], StreamingQuery]) -> None:
        """Release each pending segment and run the job on it. The job must terminate on its own."""
        self._run_before(math.inf, start_job)

    def run_to_pause(self, start_job: Callable[[], StreamingQuery]) -> None:
        self._run_before(self._pause, start_job)

    def skip_to_pause(self) -> None:
        """Release all segments before the pause at once, as the backlog for a new job."""
        while self._waiting[1] < self._pause:
            self._release(self._waiting.pop(0))
        self._release(self._waiting[0])

    def _run_before(
        self, stop_segment: float, start_job: Callable[[], StreamingQuery]
    ) -> None:
        while self._waiting and self._waiting[0] < stop_segment:
            self._release(self._waiting[0])
            start_job().awaitTermination()
            self._waiting.pop(0)

    def _release(self, segment: int) -> None:
        for feed in self._feeds:
            staged_folder = self._folder / f"waiting/segment={segment}/feed={feed}"
            if staged_folder.exists():
                staged_folder.move_to(
                    self._folder / f"topics/{feed}/segment-{segment:09d}"
                )


def bytes_per_batch(spark: SparkSession) -> int:
    """Return the target on-disk size of a micro-batch, chosen to fit comfortably on the cluster."""
    return spark.sparkContext.defaultParallelism * SEGMENT_BYTES_PER_CORE


def _segment_count(messages: DataFrame) -> int:
    input_bytes = estimate_input_bytes(messages) or 0
    return max(
        MIN_SEGMENTS, math.ceil(input_bytes / bytes_per_batch(messages.sparkSession))
    )


def _files_per_segment(messages: DataFrame, segments: int) -> int:
    """Return the file count: one per core for parallelism, unless files would be tiny or huge."""
    segment_bytes = (estimate_input_bytes(messages) or 0) // segments
    parallelism = min(
        segment_bytes // MIN_TASK_BYTES,
        messages.sparkSession.sparkContext.defaultParallelism,
    )
    return max(1, parallelism, segment_bytes // SEGMENT_BYTES_PER_CORE)


def _bucket_index(
    value: Column, boundaries: Sequence[int], low: int, high: int
) -> Column:
    """Build a binary search expression that counts the sorted boundaries at or below ``value``."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    below = _bucket_index(value, boundaries, low, middle)
    above = _bucket_index(value, boundaries, middle + 1, high)
    return F.when(value < boundaries[middle], below).otherwise(above)

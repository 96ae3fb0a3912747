"""Streaming jobs for archiving, offset tracking, topic compaction and repartitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echoless.model import FEED_POSITION, OFFSET_SORT_KEY
from echoless.operators.ingest import ingest_json
from echoless.operators.maintenance import (
    build_archive_rows,
    validate_event_time,
    compact_topic,
    highest_offsets,
    max_offsets_by_period,
)
from echoless.operators.publish import to_messages
from echoless.sources.folders import Folder
from echoless.sources.tables import AppendTable, MergeTable
from echoless.sources.topics import Topic, TopicWriter
from echoless.streaming.delivery import BatchHandler, with_quarantine, start_batches


def make_archive_handler(
    archive: AppendTable, quarantine: AppendTable, now: Column | None = None
) -> BatchHandler:
    """Return a handler that archives records and quarantines those without a valid event time."""

    def append_to_archive(valid_df: DataFrame, batch: int) -> None:
        archive.append(build_archive_rows(valid_df, now), batch)

    return lambda records, batch: with_quarantine(quarantine, append_to_archive)(
        validate_event_time(records), batch
    )


class OffsetLog:
    """Tracks the highest offset per partition and minute in ``offsets``.

    Per-minute rows are upserted rather than finalized by a watermark, so late messages are
    always included.
    """

    def __init__(self, work_dir: Folder):
        self.offsets = MergeTable(
            work_dir / "offsets", highest_offsets, OFFSET_SORT_KEY
        )
        self._work = work_dir

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        def upsert_offsets(df: DataFrame, batch: int) -> None:
            self.offsets.merge(max_offsets_by_period(df), batch)

        return start_batches(
            messages.drop("msg_key", "msg_value"), upsert_offsets, self._work, interval
        )


class TopicCompactor:
    """Maintains a topic's latest message per key in ``snapshot``. A tombstone deletes its key."""

    def __init__(self, work_dir: Folder):
        self.snapshot = MergeTable(work_dir / "snapshot", compact_topic)
        self._work = work_dir

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start compaction, ignoring null keys. Each partition must arrive in offset order."""
        keyed_df = messages.filter(F.isnotnull("msg_key"))
        return start_batches(keyed_df, self.snapshot.merge, self._work, interval)


class TopicRepartitioner:
    """Republishes JSON feeds to a single ``topic`` partitioned by record key.

    Values are copied byte for byte, without deduplication. Invalid messages go to ``quarantine``.
    """

    def __init__(self, work_dir: Folder, topic: Topic):
        self.topic = TopicWriter(work_dir.spark, topic, bookmark=work_dir / "bookmark")
        self.quarantine = AppendTable(work_dir / "quarantine")
        self._work = work_dir

    def start(self, feeds: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start republishing. Range-sorting each batch by time orders hot keys without skew."""

        def publish(records: DataFrame, batch: int) -> None:
            sorted_df = records.orderBy("arrival_time", *FEED_POSITION)
            self.topic.write(
                to_messages(sorted_df, F.col("record_key"), F.col("value")), batch
            )

        parsed_df = ingest_json(feeds.withColumn("value", F.col("msg_value"))).drop(
            "payload"
        )
        return start_batches(
            parsed_df, with_quarantine(self.quarantine, publish), self._work, interval
        )

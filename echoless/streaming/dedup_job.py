"""The main job: union redundant feeds, deduplicate by key, and publish the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from echoless.config import DedupConfig, Feed, Sink
from echoless.model import REGISTRY_SCHEMA
from echoless.operators.dedup import DedupRule
from echoless.operators.formats import ingest_feeds
from echoless.operators.ingest import union_feeds
from echoless.operators.publish import (
    to_avro_messages,
    records_as_avro,
    records_as_json,
)
from echoless.operators.quarantine import dead_letters, fail_on_rejects
from echoless.sources.folders import Folder
from echoless.sources.tables import AppendTable
from echoless.sources.topics import TopicWriter, read_from_earliest, read_from_latest
from echoless.streaming.delivery import BatchHandler, fan_out_sequential
from echoless.streaming.rolling_dedup import AlignedDedup, RollingDedup
from echoless.streaming.wall_clock import ProcessingTimeDedup


class DedupJob:
    """Deduplicates the records once for all sinks.

    Malformed messages go to ``quarantine`` under ``work_dir``. A retained record that is
    incompatible with an Avro sink's schema goes to ``unfit/<topic>`` for that sink, but still
    suppresses duplicates in its window and is published to the other sinks. Writer schemas are
    looked up on every batch, so new ones don't require a restart.
    """

    def __init__(self, spark: SparkSession, config: DedupConfig):
        self._spark, self._config = spark, config
        self._work = work_dir = Folder(spark, config.work_dir)
        self._strict = config.on_bad_message == "fail"
        sinks = [
            _make_publish_handler(spark, sink, work_dir, self._strict)
            for sink in config.sinks
        ]
        rule = DedupRule(
            ("record_key",), "arrival_time", config.ttl_ms, tuple(config.tie_break)
        )
        if config.clock == "wall":
            self.dedup = ProcessingTimeDedup(rule, work_dir, *sinks)
        elif config.clock == "arrival":
            self.dedup = RollingDedup(rule, work_dir, *sinks, grace_ms=config.grace_ms)
        else:
            partitions = sum(feed.topic.partitions for feed in config.feeds)
            self.dedup = AlignedDedup(rule, work_dir, *sinks, partitions=partitions)

    def start(self) -> StreamingQuery:
        """Start the job, or resume it from the checkpoint in its ``work_dir``."""
        feeds = self._config.feeds
        streams = {
            feed.name: _subscribe(self._spark, feed, self._work) for feed in feeds
        }
        return self.dedup.start(
            union_feeds(streams), self._config.trigger_interval, self._ingest
        )

    def _ingest(self, messages: DataFrame) -> DataFrame:
        formats = {f.name: f.format for f in self._config.feeds}
        path = self._config.registry_path
        registry_df = (
            self._spark.read.schema(REGISTRY_SCHEMA).parquet(path) if path else None
        )
        parsed_df = ingest_feeds(messages, formats, registry_df)
        return fail_on_rejects(parsed_df) if self._strict else parsed_df


def _subscribe(spark: SparkSession, feed: Feed, work_dir: Folder) -> DataFrame:
    if feed.start == "earliest":
        return read_from_earliest(spark, feed.topic)
    return read_from_latest(spark, feed.topic, work_dir / "start_positions" / feed.name)


def _make_publish_handler(
    spark: SparkSession, sink: Sink, work_dir: Folder, strict: bool
) -> BatchHandler:
    writer = TopicWriter(
        spark, sink.topic, bookmark=work_dir / "bookmarks" / sink.topic.name
    )
    if sink.format == "json":
        return lambda deduped_df, batch: writer.write(
            records_as_json(deduped_df), batch
        )
    dead_letter_table = AppendTable(work_dir / "unfit" / sink.topic.name)
    write = fan_out_sequential(
        lambda encoded_df, batch: writer.write(to_avro_messages(encoded_df), batch),
        lambda encoded_df, batch: dead_letter_table.append(
            dead_letters(encoded_df), batch
        ),
    )

    def publish(deduped_df: DataFrame, batch: int) -> None:
        encoded_df = records_as_avro(deduped_df, sink.schema, sink.schema_id)
        write(fail_on_rejects(encoded_df) if strict else encoded_df, batch)

    return publish

"""End-to-end deduplication pipelines, and plans that publish stored rows to topics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.config import DedupConfig, Feed, Sink
from echoless.functions.binary import lower_hex
from echoless.functions.json_values import parse_members
from echoless.functions.times import MINUTE_MS
from echoless.model import (
    AUTHORIZATION,
    AUTHORIZATION_SCHEMA_ID,
    DEFAULT_TTL_MS,
    FEED_POSITION,
    TOPIC_POSITION,
)
from echoless.operators.conform import conform_messages
from echoless.operators.ingest import union_feeds
from echoless.operators.maintenance import summarize_events
from echoless.operators.publish import (
    to_avro_messages,
    encode_conformed,
    events_as_avro,
    events_as_json,
)
from echoless.operators.skew import with_running_aggregate
from echoless.plans.inputs import (
    CUTOVER,
    JSON_FEEDS,
    UNREACHABLE_PATH,
    read_event_table,
    failing_on_unreachable,
    build_loader_config,
    read_raw_feeds,
    replay_feeds,
    schema_registry,
    quarantine_rejects,
)
from echoless.sources.captures import (
    capture_path,
    read_capture,
    read_messages,
    repartition_for_parallelism,
)
from echoless.sources.folders import Folder, create_workspace
from echoless.sources.registry import find_schema
from echoless.sources.replay import Replay
from echoless.sources.topics import Topic, TopicWriter, folder_topic
from echoless.streaming.dedup_job import DedupJob
from echoless.streaming.loader_job import LoaderJob
from echoless.streaming.table_jobs import TopicRepartitioner


def dedup_and_publish_feeds(
    spark: SparkSession, data_dir: str, **overrides: object
) -> DataFrame:
    """Union both feeds, deduplicate with a five-minute TTL, and publish as JSON and Avro.

    ``overrides`` replace the default ``DedupConfig`` settings, such as ``ttl_ms``. The job is
    stopped and resumed midway. Returns each deduplicated record's value in both topics.
    """
    workspace = create_workspace(spark, "publish-feeds")
    sinks = [_json_sink(workspace), _avro_sink(workspace)]
    with replay_feeds(spark, data_dir) as replay:
        config = _build_job_config(replay, sinks, workspace, **overrides)
        replay.run(DedupJob(spark, config).start)

    json_df, avro_df = (
        _read_published(spark, sink.topic, FEED_POSITION) for sink in sinks
    )
    avro_values = avro_df.select(
        *FEED_POSITION, lower_hex("msg_value").alias("avro_hex")
    )
    json_values = json_df.select(
        *FEED_POSITION, "record_key", _cast_to_string("msg_value", "json_value")
    )
    return json_values.join(avro_values, list(FEED_POSITION), "left")


def dedup_publish_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedup job with a 60 s TTL through a planned stop and a crash to test recovery.

    After the stop, the Avro topic is unreachable, so the job fails between its two writes and is
    restarted. Returns the messages of both topics, which match those of an uninterrupted run.
    """
    workspace = create_workspace(spark, "recovery-drill")
    json_sink, avro_sink = sinks = [_json_sink(workspace), _avro_sink(workspace)]
    failing_sink = replace(
        avro_sink, topic=replace(avro_sink.topic, path=UNREACHABLE_PATH)
    )

    with replay_feeds(spark, data_dir, pause_at=CUTOVER) as replay:
        config = _build_job_config(replay, sinks, workspace, ttl_ms=MINUTE_MS)
        replay.run_to_pause(DedupJob(spark, config).start)
        with failing_on_unreachable():
            replay.run(
                DedupJob(spark, replace(config, sinks=[json_sink, failing_sink])).start
            )
        replay.run(DedupJob(spark, config).start)

    json_df, avro_df = (
        _read_published(spark, sink.topic, FEED_POSITION).select(
            F.lit(sink.format).alias("sink"),
            *FEED_POSITION,
            "record_key",
            F.isnull("msg_value").alias("is_tombstone"),
        )
        for sink in sinks
    )
    return json_df.unionByName(avro_df)


def feeds_to_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both feeds, publish JSON, load that topic, and return counts for each stage."""
    workspace = create_workspace(spark, "feeds-to-table")
    sink = _json_sink(workspace)
    with replay_feeds(spark, data_dir) as replay:
        replay.run(DedupJob(spark, _build_job_config(replay, [sink], workspace)).start)

    routes = {sink.topic.name: "authorizations"}
    loader = LoaderJob(spark, build_loader_config([sink.topic], routes, workspace))
    loader.start().awaitTermination()

    load_counts = loader.load_log.read().select(
        F.col("messages").alias("published"), "tombstones", "dead_letters"
    )
    table_summary = summarize_events(loader.tables["authorizations"].read())
    metrics = (
        read_raw_feeds(spark, data_dir)
        .agg(F.count("*").alias("messages"))
        .unionByName(load_counts, allowMissingColumns=True)
        .unionByName(table_summary, allowMissingColumns=True)
    )
    count_columns = ("messages", "published", "tombstones", "dead_letters", "row_count")
    return metrics.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
        *(F.max(name).alias(name) for name in ("first_event_time", "last_event_time")),
    )


def dedup_avro_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Avro topics with mixed schema versions and publish the result as JSON."""
    workspace = create_workspace(spark, "avro-feeds")
    sink = _json_sink(workspace)
    with Replay.in_arrival_order(
        {"avro": read_capture(spark, data_dir, "avro_feed")}
    ) as replay:
        config = DedupConfig(
            feeds=[Feed("avro", replay.topic("avro"), format="avro", start="earliest")],
            ttl_ms=DEFAULT_TTL_MS,
            sinks=[sink],
            work_dir=(workspace / "job").path,
            clock="arrival",
            tie_break=TOPIC_POSITION,
            registry_path=capture_path(data_dir, "schema_registry"),
            interval=None,
        )
        replay.run(DedupJob(spark, config).start)

    json_value = F.col("msg_value").cast("string")
    members = parse_members(json_value, ["authId", "chipData"])
    return _read_published(spark, sink.topic, TOPIC_POSITION).select(
        *TOPIC_POSITION,
        "record_key",
        json_value.alias("json_value"),
        F.size(F.json_object_keys(json_value)).alias("field_count"),
        members["authId"].alias("auth_id"),
        members["chipData"].alias("chip_data"),
    )


def dedup_wall_clock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedup job on processing time, as in production.

    A replay is much faster than the original traffic, so each key is emitted about once per
    five minutes of replay run time.
    """
    workspace = create_workspace(spark, "wall-clock")
    sink = _json_sink(workspace)
    with replay_feeds(spark, data_dir) as replay:
        config = _build_job_config(replay, [sink], workspace, clock="wall")
        replay.run(DedupJob(spark, config).start)
    published = _read_published(spark, sink.topic, FEED_POSITION)
    return published.select(
        *FEED_POSITION, "record_key", _cast_to_string("msg_value", "json_value")
    )


def repartition_topic_by_key(
    spark: SparkSession, data_dir: str, partitions: int = 12
) -> DataFrame:
    """Republish both feeds to one topic partitioned by key, preserving per-key order.

    Returns each message with its new partition, offset and per-key sequence number.
    """
    workspace = create_workspace(spark, "repartition")
    job = TopicRepartitioner(
        workspace,
        replace(folder_topic(workspace, "auth_by_key"), partitions=partitions),
    )
    with replay_feeds(spark, data_dir) as replay:
        replay.run(lambda: job.start(union_feeds(replay.streams())))
    published = job.topic.read_back().select(
        *(F.col("origin")[name].alias(name) for name in FEED_POSITION),
        _cast_to_string("msg_key", "record_key"),
        F.length("msg_value").cast("bigint").alias("value_bytes"),
        F.col("partition_id").alias("out_partition"),
        F.col("msg_offset").alias("out_offset"),
    )
    sequenced = with_running_aggregate(
        published, ["record_key"], ["out_offset"], "key_seq", F.sum, F.lit(1)
    )
    return sequenced.withColumn("key_seq", F.zeroifnull("key_seq") + 1)


def publish_json_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event table to a keyed JSON topic and return the messages read back from it."""
    writer = TopicWriter(
        spark, folder_topic(create_workspace(spark, "json-topic"), "auth_prepared")
    )
    writer.write(
        events_as_json(repartition_for_parallelism(read_event_table(spark, data_dir)))
    )
    json_value = F.col("msg_value").cast("string")
    members = parse_members(json_value, ["eventTime", "amount", "deviceType"])
    return (
        writer.read_back()
        .withColumn("members", members)
        .select(
            _cast_to_string("msg_key", "record_key"),
            json_value.alias("json_value"),
            F.array_join(F.json_object_keys(json_value), ",").alias("member_names"),
            F.col("members.eventTime").alias("event_time_text"),
            F.col("members.amount").cast("double").alias("amount"),
            F.col("members.deviceType").alias("device_type"),
        )
    )


def publish_avro_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event table as Avro messages in the schema registry wire format."""
    writer = TopicWriter(spark, _avro_sink(create_workspace(spark, "avro-topic")).topic)
    events = repartition_for_parallelism(read_event_table(spark, data_dir))
    writer.write(events_as_avro(events, AUTHORIZATION, AUTHORIZATION_SCHEMA_ID))
    avro_hex = lower_hex("msg_value").alias("avro_hex")
    return writer.read_back().select(_cast_to_string("msg_key", "record_key"), avro_hex)


def publish_avro_any_schema(
    spark: SparkSession, data_dir: str, subject: str = "auth_detail"
) -> DataFrame:
    """Conform the detail feed to the latest schema of a registry subject, and publish it as Avro.

    Returns every input message with its published value or its quarantine reason.
    """
    workspace = create_workspace(spark, "avro-any-schema")
    target = find_schema(schema_registry(spark, data_dir), subject)
    conformed = conform_messages(
        read_messages(spark, data_dir, "detail_feed"), target.schema
    )
    encoded = quarantine_rejects(
        encode_conformed(conformed, target.schema, target.schema_id), workspace
    )
    writer = TopicWriter(spark, folder_topic(workspace, f"{subject}_avro"))
    writer.write(to_avro_messages(encoded))

    published = _read_published(
        spark, writer.topic, ["partition_id", "msg_offset"]
    ).select(
        "partition_id",
        "msg_offset",
        F.nvl2("msg_value", F.lit("published"), F.lit("tombstone")).alias("outcome"),
        lower_hex("msg_value").alias("avro_hex"),
    )
    quarantined = spark.read.parquet((workspace / "quarantine").path).select(
        "partition_id",
        "msg_offset",
        F.lit("quarantined").alias("outcome"),
        "reason",
        "bad_field",
    )
    return published.unionByName(quarantined, allowMissingColumns=True)


def _json_sink(workspace: Folder) -> Sink:
    return Sink(folder_topic(workspace, "auth_prepared"))


def _avro_sink(workspace: Folder) -> Sink:
    topic = folder_topic(workspace, "auth_prepared_avro")
    return Sink(topic, "avro", AUTHORIZATION, AUTHORIZATION_SCHEMA_ID)


def _build_job_config(
    replay: Replay, sinks: Sequence[Sink], workspace: Folder, **overrides: object
) -> DedupConfig:
    feeds = [Feed(name, replay.topic(name), start="earliest") for name in JSON_FEEDS]
    defaults = {
        "feeds": feeds,
        "ttl_ms": DEFAULT_TTL_MS,
        "clock": "arrival",
        "interval": None,
    }
    return DedupConfig(
        sinks=sinks, work_dir=(workspace / "job").path, **defaults | overrides
    )


def _read_published(
    spark: SparkSession, topic: Topic, position_columns: Sequence[str]
) -> DataFrame:
    """Read a topic's published keys and values with the positions of their source messages."""
    origin_columns = (F.col("origin")[name].alias(name) for name in position_columns)
    published = TopicWriter(spark, topic).read_back()
    return published.select(
        *origin_columns, _cast_to_string("msg_key", "record_key"), "msg_value"
    )


def _cast_to_string(binary_column: str, alias: str) -> Column:
    return F.col(binary_column).cast("string").alias(alias)

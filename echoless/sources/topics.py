"""Read and write topics backed by Kafka or by folders of Parquet files with the message schema.

Kafka requires Spark's ``spark-sql-kafka-0-10`` package. Folder topics have no extra dependencies.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.model import MESSAGE_COLUMNS, MESSAGE_SCHEMA, ORIGIN_TYPE
from echoless.sources.folders import Folder, ManagedFolder
from echoless.sources.tables import BEFORE_FIRST_BATCH, AppendTable

DEFAULT_PARTITIONS = 12

# ``monotonically_increasing_id`` stores the row index within a task in this many low bits.
_ID_ROW_BITS = 33
# A folder topic's offset packs the batch number, task index and row index into one integer.
_TASK_BITS, _ROW_BITS = 18, 25


@dataclass(frozen=True)
class Topic:
    """Topic configuration. Exactly one of ``bootstrap_servers`` and ``path`` must be set.

    For reads, ``name`` may be a comma-separated list of topics. ``options`` are passed through to
    the Spark reader or writer, e.g. ``kafka.security.protocol`` or ``maxFilesPerTrigger``.
    ``partitions`` is the partition count, which defaults to 12 when writing a folder topic.
    """

    name: str
    bootstrap_servers: str | None = None
    path: str | None = None
    options: Mapping[str, object] = field(default_factory=dict, repr=False)
    partitions: int | None = None

    def __post_init__(self):
        if not self.name:
            raise ValueError("a topic needs a name")
        if bool(self.bootstrap_servers) == bool(self.path):
            raise ValueError(
                f"topic {self.name} needs either bootstrap_servers or a path"
            )
        if self.partitions is not None and self.partitions not in range(1, 100_001):
            raise ValueError(
                f"topic {self.name} can't have {self.partitions!r} partitions"
            )


def read_from_earliest(
    spark: SparkSession, topic: Topic, with_origin: bool = False
) -> DataFrame:
    """Stream the topic from its earliest available offsets.

    ``with_origin`` adds the ``origin`` column written by ``TopicWriter``, which is null if absent.
    """
    if topic.bootstrap_servers:
        return _read_kafka(spark, topic, "earliest", with_origin)
    schema = (
        f"{MESSAGE_SCHEMA}, origin {ORIGIN_TYPE}" if with_origin else MESSAGE_SCHEMA
    )
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.options(**topic.options).parquet(topic.path)


def read_from_latest(
    spark: SparkSession, topic: Topic, offsets_dir: Folder
) -> DataFrame:
    """Stream messages that arrive after the first subscription; later calls reuse those offsets.

    Starting offsets are stored in the query checkpoint for Kafka, or ``offsets_dir`` for folders.
    """
    if topic.bootstrap_servers:
        return _read_kafka(spark, topic, "latest")
    reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True)
    by_partition = reader.parquet(topic.path).groupBy("topic", "partition_id")
    offsets_table = AppendTable(offsets_dir)
    offsets_table.append(
        by_partition.agg(F.max("msg_offset").alias("history_end")), BEFORE_FIRST_BATCH
    )
    return (
        read_from_earliest(spark, topic)
        .join(offsets_table.read(), ["topic", "partition_id"], "left")
        .filter(
            F.col("history_end").isNull() | (F.col("msg_offset") > F.col("history_end"))
        )
        .select(*MESSAGE_COLUMNS)
    )


class TopicWriter:
    """Writes batches of ``msg_key``, ``msg_value`` and ``origin`` (the source message's position).

    Messages are partitioned by key. Writes to a folder topic are exactly-once. An interrupted Kafka
    write may produce duplicates on retry, which the loader can detect using ``origin``.
    Streaming jobs pass ``bookmark``, a folder of commit markers for batches sent to Kafka.
    """

    def __init__(
        self, spark: SparkSession, topic: Topic, bookmark: Folder | None = None
    ):
        self.topic, self._bookmark = topic, bookmark
        self._table = AppendTable(Folder(spark, topic.path)) if topic.path else None
        self._last_receipt: ManagedFolder | None = None

    def write(self, messages: DataFrame, batch: int | None = None) -> None:
        """Write ``batch`` unless it is already committed. Without a batch ID, write a new batch."""
        if self._table is None:
            self._send(messages, batch)
        elif batch is None:
            self._table.append_next(self._positioned(messages))
        else:
            self._table.append(self._positioned(messages), batch)

    def read_back(self) -> DataFrame:
        """Read all messages written to a folder topic so far."""
        if self._table is None:
            raise ValueError(f"topic {self.topic.name} is not a folder")
        return self._table.read()

    def _send(self, messages: DataFrame, batch: int | None) -> None:
        commit_marker = (
            batch is not None and self._bookmark and self._bookmark / f"sent-{batch}"
        )
        if commit_marker and commit_marker.exists():
            return
        to_kafka(messages).write.format("kafka").options(
            **producer_options(self.topic)
        ).save()
        if commit_marker:
            staging_dir = self._bookmark.new_child(".pending")
            staging_dir.create()
            previous_marker, self._last_receipt = (
                self._last_receipt,
                staging_dir.move_to(commit_marker),
            )
            if previous_marker:
                previous_marker.remove()

    def _positioned(self, messages: DataFrame) -> DataFrame:
        """Add topic metadata. Offsets increase in row order, with gaps to avoid a shuffle."""
        task_index = F.spark_partition_id()
        row_index = F.monotonically_increasing_id() % 2**_ID_ROW_BITS
        base_offset = self._table.batch_count() << _TASK_BITS + _ROW_BITS
        offset = F.when(
            (task_index < 2**_TASK_BITS) & (F.col("row") < 2**_ROW_BITS),
            F.shiftleft(task_index.cast("bigint"), _ROW_BITS)
            + F.col("row")
            + base_offset,
        ).otherwise(F.raise_error(F.lit("too large for one batch of a folder topic")))
        partition_hash = F.nvl2("msg_key", F.xxhash64("msg_key"), "row")
        num_partitions = F.lit(self.topic.partitions or DEFAULT_PARTITIONS)
        return messages.withColumn("row", row_index).select(
            F.lit(self.topic.name).alias("topic"),
            F.pmod(partition_hash, num_partitions).cast("int").alias("partition_id"),
            offset.alias("msg_offset"),
            F.current_timestamp().alias("arrival_time"),
            *messages.columns,
        )


def folder_topic(parent: Folder, name: str) -> Topic:
    return Topic(name, path=(parent / name).path)


def consumer_options(topic: Topic, starting_offsets: str) -> dict[str, object]:
    return {
        "kafka.bootstrap.servers": topic.bootstrap_servers,
        "kafka.isolation.level": "read_committed",
        "subscribe": topic.name,
        "startingOffsets": starting_offsets,
        **topic.options,
    }


def producer_options(topic: Topic) -> dict[str, object]:
    return {
        "kafka.bootstrap.servers": topic.bootstrap_servers,
        "kafka.acks": "all",
        "topic": topic.name,
        **topic.options,
    }


def from_kafka(df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the message schema, parsing ``origin`` from any headers."""
    kafka_columns = "topic", "partition", "offset", "timestamp", "key", "value"
    columns = [
        F.col(old).alias(new) for old, new in zip(kafka_columns, MESSAGE_COLUMNS)
    ]
    if "headers" in df.columns:
        header = F.get(F.filter("headers", lambda header: header["key"] == "origin"), 0)
        columns.append(
            F.from_json(header["value"].cast("string"), ORIGIN_TYPE).alias("origin")
        )
    return df.select(*columns)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Map messages to the Kafka sink schema, with ``origin`` as a JSON header."""
    columns = [F.col("msg_key").alias("key"), F.col("msg_value").alias("value")]
    if "origin" in messages.columns:
        value = F.to_json("origin").cast("binary").alias("value")
        columns.append(
            F.array(F.struct(F.lit("origin").alias("key"), value)).alias("headers")
        )
    return messages.select(*columns)


def _read_kafka(
    spark: SparkSession, topic: Topic, starting_offsets: str, with_origin: bool = False
) -> DataFrame:
    options = consumer_options(topic, starting_offsets) | {
        "includeHeaders": with_origin
    }
    return from_kafka(spark.readStream.format("kafka").options(**options).load())

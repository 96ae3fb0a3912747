"""Tests for folder topics and the parts of the Kafka integration that don't require a broker."""

from pyspark.sql import DataFrameWriter

from echoless.operators.publish import to_messages
from echoless.sources.topics import (
    Topic,
    TopicWriter,
    consumer_options,
    folder_topic,
    from_kafka,
    producer_options,
    to_kafka,
)
from tests.support.rows import messages, collect_tuples, values


def test_broker_options_pass_through_and_override_defaults():
    ssl_topic = Topic("t", "broker:9092", options={"kafka.security.protocol": "SSL"})
    assert consumer_options(ssl_topic, "latest") == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.isolation.level": "read_committed",
        "kafka.security.protocol": "SSL",
        "subscribe": "t",
        "startingOffsets": "latest",
    }
    assert producer_options(ssl_topic)["kafka.acks"] == "all"
    assert (
        producer_options(Topic("t", "broker:9092", options={"kafka.acks": 1}))[
            "kafka.acks"
        ]
        == 1
    )
    assert "SSL" not in repr(ssl_topic)


def test_messages_map_to_and_from_kafka_schema(spark):
    messages_df = values(spark, ["v"])
    kafka_df = messages_df.toDF(
        "topic", "partition", "offset", "timestamp", "key", "value"
    )
    assert (
        from_kafka(kafka_df.select(*sorted(kafka_df.columns))).collect()
        == messages_df.collect()
    )
    origin_header = {
        "key": "origin",
        "value": b'{"topic":"t","partition_id":0,"msg_offset":0}',
    }
    produced_df = to_kafka(
        to_messages(messages_df, messages_df.msg_key, messages_df.msg_value)
    )
    assert collect_tuples(produced_df) == [(b"k", b"v", [origin_header])]
    consumed_df = from_kafka(
        kafka_df.withColumn("headers", produced_df.select("headers").scalar())
    )
    assert tuple(consumed_df.first().origin) == (None, "t", 0, 0)


def test_folder_topic_partitions_by_key_and_preserves_order(spark, work):
    for write_index in range(2):
        messages_df = messages(
            spark, [(f"k{n % 20}", f"{write_index}-{n:02}") for n in range(60)]
        )
        writer = TopicWriter(spark, folder_topic(work, "t"))
        writer.write(messages_df.select("msg_key", "msg_value"))
    stored_rows = writer.read_back().orderBy("msg_offset").collect()
    assert len({row.msg_offset for row in stored_rows}) == 120
    assert [row.msg_value for row in stored_rows] == sorted(
        row.msg_value for row in stored_rows
    )
    assert len({(row.msg_key, row.partition_id) for row in stored_rows}) == 20
    assert len({row.partition_id for row in stored_rows}) > 5


def test_completed_batch_is_not_resent_after_restart(spark, work, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: save_calls.append(writer)
    )
    topic = Topic("t", "broker:9092")
    messages_df = values(spark, ["v"])
    for batch_ids in ([0, 1], [1, 2]):
        restarted_writer = TopicWriter(spark, topic, bookmark=work)
        for batch_id in batch_ids:
            restarted_writer.write(messages_df, batch_id)
    assert len(save_calls) == 3
    assert work.names() == ["sent-1", "sent-2"]

"""Input readers and deduplication rules shared by the plans."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession

from echoless.config import LoaderConfig
from echoless.model import DEFAULT_TTL_MS, EVENT_DETAILS, FEED_POSITION
from echoless.operators.dedup import DedupRule, deduplicate
from echoless.operators.ingest import ingest_json, union_feeds
from echoless.operators.quarantine import filter_valid_rows, dead_letters
from echoless.sources.captures import read_capture, read_messages
from echoless.sources.database import DatabaseTable, execute
from echoless.sources.folders import Folder, is_local, stash
from echoless.sources.registry import Registry, load_referenced_schemas
from echoless.sources.replay import Replay, bytes_per_batch
from echoless.sources.tables import AppendTable
from echoless.sources.topics import Topic
from echoless.streaming.batch_limits import BatchLimits

# Maps each of the two redundant JSON feeds to its capture table.
JSON_FEEDS = {"a": "feed_a", "b": "feed_b"}

# Timestamp at which plans restart, switch from backfill to streaming, or split training from scoring.
CUTOVER = datetime(2025, 3, 12, tzinfo=UTC)

FEED_RULE = DedupRule(("record_key",), "arrival_time", DEFAULT_TTL_MS, FEED_POSITION)
EVENT_RULE = DedupRule(("auth_id",), "event_time", DEFAULT_TTL_MS, EVENT_DETAILS)

# The only columns required for deduplication.
KEYED_POSITION = (*FEED_POSITION, "record_key", "arrival_time")

# No file system supports this scheme, so writing here simulates a sink outage.
UNREACHABLE_PATH = "unreachable:/folder"

# Spark config key for the database's JDBC URL.
DATABASE_URL = "spark.echoless.databaseUrl"
# In local mode, fall back to an in-process Derby database if the URL is unset.
_EMBEDDED_DATABASE = "jdbc:derby:memory:echoless;create=true"

_SMALL_MESSAGE_BYTES = 100


def read_json_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the messages of each JSON feed, for plans that parse them."""
    return {
        feed: read_messages(spark, data_dir, table)
        for feed, table in JSON_FEEDS.items()
    }


def read_stored_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the messages of each JSON feed as stored in the capture."""
    return {
        feed: read_capture(spark, data_dir, table) for feed, table in JSON_FEEDS.items()
    }


def read_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw messages of both JSON feeds, for plans that don't parse them."""
    return union_feeds(read_stored_feeds(spark, data_dir))


def parse_valid_records(
    feeds: Mapping[str, DataFrame], members: Sequence[str] = ()
) -> DataFrame:
    """Parse the feeds into keyed records, dropping tombstones and invalid messages."""
    return filter_valid_rows(ingest_json(union_feeds(feeds), members))


def read_feed_records(
    spark: SparkSession,
    data_dir: str,
    *columns: str | Column,
    members: Sequence[str] = (),
) -> DataFrame:
    """Select ``columns`` from both feeds' valid records, for plans that read them once."""
    return parse_valid_records(read_json_feeds(spark, data_dir), members).select(
        *columns
    )


def materialize_feed_records(
    spark: SparkSession,
    data_dir: str,
    *columns: str | Column,
    members: Sequence[str] = (),
) -> DataFrame:
    """Materialize ``KEYED_POSITION`` and any extra ``columns`` of both feeds' records for reuse."""
    return stash(
        read_feed_records(spark, data_dir, *KEYED_POSITION, *columns, members=members)
    )


def replay_feeds(
    spark: SparkSession, data_dir: str, pause_at: datetime | None = None
) -> Replay:
    return Replay.in_arrival_order(read_stored_feeds(spark, data_dir), pause_at)


def read_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_capture(spark, data_dir, "auth_events")


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event table deduplicated by ``auth_id`` with a five-minute TTL."""
    return deduplicate(read_event_table(spark, data_dir), EVENT_RULE)


def schema_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_capture(spark, data_dir, "schema_registry")


def load_avro_feed_schemas(spark: SparkSession, data_dir: str) -> Registry:
    messages = read_capture(spark, data_dir, "avro_feed")
    return load_referenced_schemas(schema_registry(spark, data_dir), messages)


def quarantine_rejects(df: DataFrame, workspace: Folder) -> DataFrame:
    """Write rejected messages to ``quarantine`` in ``workspace`` and return the valid rows.

    The input is materialized first so that it is parsed only once.
    """
    materialized = stash(df)
    AppendTable(workspace / "quarantine").append_next(dead_letters(materialized))
    return materialized.filter("reason IS NULL")


def build_loader_config(
    sources: Sequence[Topic],
    routes: Mapping[str, str],
    workspace: Folder,
    **overrides: object,
) -> LoaderConfig:
    """Configure a loader to process the backlog in batches sized to cluster capacity, then stop."""
    batch_bytes = bytes_per_batch(workspace.spark)
    defaults = {
        "tables_dir": (workspace / "tables").path,
        "work_dir": (workspace / "loader").path,
        "limits": BatchLimits(batch_bytes // _SMALL_MESSAGE_BYTES, batch_bytes),
    }
    return LoaderConfig(sources, routes, interval=None, **defaults | overrides)


def create_database_table(
    spark: SparkSession, name_prefix: str, columns_ddl: str
) -> DatabaseTable:
    """Create an empty table in the database configured by ``spark.echoless.databaseUrl``."""
    url = spark.conf.get(DATABASE_URL, _EMBEDDED_DATABASE if is_local(spark) else None)
    if url is None:
        raise ValueError(
            f"set {DATABASE_URL} to a database that all executors can reach"
        )
    table = DatabaseTable(url, f"{name_prefix}_{uuid.uuid4().hex[:12]}")
    execute(spark, table, f"CREATE TABLE {table.table} ({columns_ddl})")
    return table


@contextmanager
def failing_on_unreachable() -> Iterator[None]:
    """Expect the block to fail on a streaming write to ``UNREACHABLE_PATH``, to test recovery."""
    try:
        yield
    except StreamingQueryException as exc:
        if UNREACHABLE_PATH.partition(":")[0] not in str(exc):
            raise
    else:
        raise RuntimeError(
            "the job should have failed while one of its outputs was down"
        )

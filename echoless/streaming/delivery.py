"""Exactly-once delivery of streaming micro-batches.

After a failure, Spark replays the uncommitted batch with the same rows and batch ID. Table and
folder topic writes are idempotent per job and batch ID, so a replay only performs missing writes.
"""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from echoless.operators.quarantine import filter_valid_rows, dead_letters
from echoless.session import coalesce_cached_partitions
from echoless.sources.folders import Folder, short_lived_stashes
from echoless.sources.tables import AppendTable, writing_as

# Takes a micro-batch and its ID. Must be idempotent, since batches can be replayed.
BatchHandler = Callable[[DataFrame, int], None]

log = logging.getLogger(__name__)


def start_batches(
    stream: DataFrame, handle: BatchHandler, work: Folder, interval: str | None = None
) -> StreamingQuery:
    """Start a query that calls ``handle`` on each micro-batch and checkpoints under ``work``.

    Without an ``interval``, the query processes all available data, in as many batches as the
    source's rate limits require, and then stops.
    """
    writer = writer_id(work)

    def process_batch(rows: DataFrame, batch: int) -> None:
        with writing_as(writer), short_lived_stashes():
            handle(rows, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    stream_writer = stream.writeStream.option(
        "checkpointLocation", (work / "checkpoint").path
    )
    with coalesce_cached_partitions(stream.sparkSession):
        return stream_writer.trigger(**trigger).foreachBatch(process_batch).start()


def writer_id(work: Folder) -> str:
    """Get or create the job's writer ID for table appends. It lasts as long as the checkpoint."""
    writer_dir = work / "checkpoint" / "writer"
    if not writer_dir.names():
        writer_dir.new_child("job").create()
    return writer_dir.names()[0]


def fan_out_parallel(*handlers: BatchHandler) -> BatchHandler:
    """Return a handler that caches each batch and runs all ``handlers`` on it concurrently."""

    def handle(rows: DataFrame, batch: int) -> None:
        with cached(rows):
            # Materialize the cache first so concurrent consumers don't each compute the batch.
            rows.select().write.format("noop").mode("append").save()
            run_concurrently(
                rows.sparkSession,
                [partial(handler, rows, batch) for handler in handlers],
            )

    return handle


def fan_out_sequential(*handlers: BatchHandler) -> BatchHandler:
    """Like ``fan_out_parallel``, but run handlers in order. The first materializes the cache."""

    def handle(rows: DataFrame, batch: int) -> None:
        with cached(rows):
            for handler in handlers:
                handler(rows, batch)

    return handle


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` within this context. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], None]]) -> None:
    """Run a batch's steps concurrently, waiting for all to finish before raising any failure."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [pool.submit(_with_query_context(spark, step)) for step in steps]
    for future in futures:
        future.result()


def with_quarantine(quarantine: AppendTable, handle: BatchHandler) -> BatchHandler:
    """Append each batch's rejected messages to ``quarantine`` and pass valid rows to ``handle``."""
    return fan_out_sequential(
        lambda df, batch: quarantine.append(dead_letters(df), batch),
        lambda df, batch: handle(filter_valid_rows(df), batch),
    )


def run_with_restarts(
    start_job: Callable[[], StreamingQuery],
    max_failures: int = 5,
    delay_seconds: float = 10,
) -> None:
    """Run a job until it terminates, restarting it from its checkpoint on failure.

    Re-raises after more than ``max_failures`` failures without a completed batch in between.
    """
    failures = 0
    while True:
        query = start_job()
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            failures = 1 if query.recentProgress else failures + 1
            if failures > max_failures:
                raise
            log.warning(
                "the job failed; restarting it from its checkpoint", exc_info=True
            )
            time.sleep(delay_seconds)


def _with_query_context(
    spark: SparkSession, step: Callable[[], None]
) -> Callable[[], None]:
    """Wrap ``step`` so another thread uses the query's writer ID and its jobs stop with the query."""
    return partial(copy_context().run, inheritable_thread_target(spark)(step))

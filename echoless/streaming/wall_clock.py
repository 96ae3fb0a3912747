"""Deduplicate a live stream by processing time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echoless.operators.dedup import open_windows
from echoless.operators.skew import get_first_per_key, null_safe_join_condition
from echoless.streaming.delivery import start_batches
from echoless.streaming.rolling_dedup import Ingest, RollingDedup


class ProcessingTimeDedup(RollingDedup):
    """Emits each key's first record immediately and drops duplicates for one processing-time TTL.

    All rows in a micro-batch share its checkpointed timestamp, so replaying a batch produces the
    same output. Only the first row per key, in the rule's sort order, can be emitted. Each task
    drops the others before the shuffle, which reduces skew from hot keys. State is a table with
    one row per open window, and no data rows are serialized to Python.
    """

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        ingest: Ingest = lambda df: df,
    ) -> StreamingQuery:
        """Start the query with a per-batch heartbeat so windows expire even when feeds are idle."""
        rate_reader = stream.sparkSession.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1
        )
        heartbeat_df = rate_reader.load(numPartitions=1).select(
            F.current_timestamp().alias("_now")
        )

        def process_batch(df: DataFrame, batch: int) -> None:
            [(batch_time_micros,)] = (
                df.filter("_now IS NOT NULL").select(F.unix_micros("_now")).collect()
            )
            messages = df.filter("_now IS NULL").drop("_now")
            self._handle(
                ingest(messages), batch, F.timestamp_micros(F.lit(batch_time_micros))
            )

        combined_df = stream.unionByName(heartbeat_df, allowMissingColumns=True)
        return start_batches(combined_df, process_batch, self._work, interval)

    def process(
        self,
        df: DataFrame,
        batch: int,
        now: Column | datetime | None = None,
        total: int | None = None,
    ) -> None:
        rule = self.rule
        now = F.lit(now)
        previous_windows = self.windows.before(batch)
        if rule.ttl_ms > 0:
            df = get_first_per_key(df, rule.keys, [rule.clock, *rule.tie_break])
        if previous_windows is not None:
            active_windows = previous_windows.filter(F.col("expires_at") > now).alias(
                "open"
            )
            df = df.alias("row").join(
                active_windows,
                null_safe_join_condition(rule.keys, "row", "open"),
                "anti",
            )
        self._deliver(
            df,
            open_windows(df.withColumn(rule.clock, now), rule, now, previous_windows),
            batch,
        )

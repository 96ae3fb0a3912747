"""Streaming metrics over deduplicated authorizations, as batch handlers for ``RollingDedup``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.functions.times import MINUTE_MS, period_start, plus_millis
from echoless.model import AUTHORIZATION
from echoless.operators.conform import conform, event_columns
from echoless.operators.ingest import with_payload_fields
from echoless.operators.payments import is_declined, sum_charged
from echoless.sources.folders import Folder
from echoless.sources.tables import AppendTable, MergeTable, SnapshotTable
from echoless.streaming.delivery import fan_out_parallel
from echoless.streaming.partition_clock import PartitionWatermark


class WindowTotals:
    """Maintains a table of totals per currency and arrival-time window, updated every batch.

    Windows are never finalized, so late records are always counted.
    """

    def __init__(self, folder: Folder, window_ms: int = 5 * MINUTE_MS):
        self.totals = MergeTable(
            folder, lambda df: _sum_by_keys(df, "window_start", "currency")
        )
        self._window_ms = window_ms

    def add(self, deduped_df: DataFrame, batch: int) -> None:
        window_start = period_start("arrival_time", self._window_ms).alias(
            "window_start"
        )
        batch_totals = (
            _parse_authorizations(deduped_df)
            .groupBy(window_start, "currency")
            .agg(*_count_aggregates(), sum_charged().alias("approved_amount"))
        )
        self.totals.merge(batch_totals, batch)


class DeclineSpikeMonitor:
    """Alerts on sliding windows in which nearly all of a merchant's authorizations are declined.

    Each alert is written once, when the slowest partition has passed the end of its window, so
    lagging feeds are included. Set ``partitions`` to the partition count if any may start late.
    """

    def __init__(
        self,
        folder: Folder,
        window_ms: int = 10 * MINUTE_MS,
        slide_ms: int = 5 * MINUTE_MS,
        min_declined: int = 5,
        min_percent: int = 80,
        partitions: int = 1,
    ):
        self.alerts = AppendTable(folder / "alerts")
        self.open_counts = SnapshotTable(folder / "open_counts")
        self._clock = PartitionWatermark(
            folder / "alert_progress", partitions=partitions
        )
        self._window_ms = window_ms
        self._slide_ms = slide_ms
        declined = F.col("declined")
        self._is_spike = (declined >= min_declined) & (
            declined * 100 >= F.col("authorizations") * min_percent
        )

    def add(self, deduped_df: DataFrame, batch: int) -> None:
        window = F.window(
            "arrival_time",
            f"{self._window_ms} milliseconds",
            f"{self._slide_ms} milliseconds",
        )
        batch_counts = (
            _parse_authorizations(deduped_df)
            .groupBy(window["start"].alias("window_start"), "merchant_id")
            .agg(*_count_aggregates())
        )
        counts = _sum_by_keys(
            self.open_counts.with_earlier(batch_counts, batch),
            "window_start",
            "merchant_id",
        )
        watermark = self._clock.advance(deduped_df, batch)
        is_complete = (
            plus_millis("window_start", self._window_ms) <= watermark
        ).eqNullSafe(True)
        fan_out_parallel(
            lambda df, batch: self.alerts.append(
                df.filter(is_complete & self._is_spike), batch
            ),
            lambda df, batch: self.open_counts.replace(df.filter(~is_complete), batch),
        )(counts, batch)

    def close(self) -> None:
        """Finalize all open windows. Call only when no more input will arrive."""
        batch = self.open_counts.next_batch()
        counts = self.open_counts.read()
        self.alerts.append(counts.filter(self._is_spike), batch)
        self.open_counts.replace(counts.filter("false"), batch)


def _parse_authorizations(records: DataFrame) -> DataFrame:
    conformed_df = conform(
        with_payload_fields(records, AUTHORIZATION.field_names), AUTHORIZATION
    )
    valid_df = conformed_df.filter(F.isnotnull("record") & F.isnull("reason"))
    return valid_df.select("arrival_time", *event_columns(F.col("record")))


def _count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("authorizations"),
        F.count_if(is_declined()).alias("declined"),
    ]


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    measures = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))

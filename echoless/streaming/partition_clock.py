"""Track a stream's watermark based on its slowest partition."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoless.sources.folders import Folder
from echoless.sources.tables import SnapshotTable

_PARTITION_KEYS = ("feed", "topic", "partition_id")


class PartitionWatermark:
    """Tracks the minimum ``time`` across the latest two records of every partition.

    If each partition is ordered by time, no later record is older than this watermark. Using two
    records prevents a single far-future timestamp from advancing it. An idle partition holds the
    watermark back, and it stays null until at least ``partitions`` partitions have been seen.
    """

    def __init__(
        self, work_dir: Folder, time: str = "arrival_time", partitions: int = 1
    ):
        self._latest = SnapshotTable(work_dir / "partition_clock")
        self._time = time
        self._partitions = max(1, partitions)

    def advance(self, df: DataFrame, batch: int) -> Column:
        """Return the watermark after applying a batch, or null if too few partitions were seen."""
        partition = F.struct(
            F.lit(0), *(name for name in _PARTITION_KEYS if name in df.columns)
        )
        order_col = "msg_offset" if "msg_offset" in df.columns else self._time
        records = df.select(partition, order_col, F.unix_micros(self._time))
        combined_df = self._latest.with_earlier(
            records.toDF("partition", "position", "time"), batch
        )
        recency_rank = F.row_number().over(
            Window.partitionBy("partition").orderBy(F.desc("position"))
        )
        self._latest.replace(
            combined_df.withColumn("age", recency_rank).filter("age <= 2").drop("age"),
            batch,
        )

        times_by_partition = defaultdict(list)
        for record in self._latest.read_batches(batch).collect():
            times_by_partition[record.partition].append(record.time)
        all_partitions_seen = len(times_by_partition) >= self._partitions
        return F.timestamp_micros(
            F.lit(
                min(map(min, times_by_partition.values()))
                if all_partitions_seen
                else None
            )
        )

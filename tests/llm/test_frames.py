import numpy as np
import pytest
from pyspark.sql import functions as F

from echoless.llm.frames import ARROW_BATCH_BYTES_CONF, annotate, scan

MEGABYTE = 1 << 20


def max_batch_bytes(session, apply_kernel) -> int:
    """Return the byte size of the largest Arrow batch sent to Python for a 20 MB text partition."""

    def get_batch_bytes(texts):
        return [np.full(len(texts), texts.get_total_buffer_size())]

    df = session.range(2000, numPartitions=1).select(
        F.rpad("id", 10_000, "x").alias("text")
    )
    input_cols = [df.text] if apply_kernel is annotate else []
    return (
        apply_kernel(df, get_batch_bytes, "bytes long", *input_cols)
        .agg(F.max("bytes"))
        .first()[0]
    )


@pytest.mark.parametrize("apply_kernel", [annotate, scan])
def test_limits_arrow_batch_size_by_default(spark, apply_kernel):
    assert max_batch_bytes(spark.newSession(), apply_kernel) < 5 * MEGABYTE


def test_respects_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_CONF, "12m")
    assert 11 * MEGABYTE < max_batch_bytes(session, scan) < 13 * MEGABYTE

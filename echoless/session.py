"""SparkSession setup with recommended settings for these jobs. No results depend on them."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so time filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch runs several large plans: cache their generated code and shorten explain output.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def build_session(
    name: str = "echoless", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the recommended settings."""
    merged = RECOMMENDED_SETTINGS | (settings or {})
    return SparkSession.builder.appName(name).config(map=merged).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def coalesce_cached_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Let AQE coalesce small partitions of data cached in this context, to write fewer files."""
    return session_setting(spark, _COALESCE_CACHED, "true")

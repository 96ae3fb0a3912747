"""Ingest feeds with different wire formats into a single DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.operators.avro import ingest_avro
from echoless.operators.ingest import ingest_json
from echoless.sources.registry import load_referenced_schemas


def ingest_feeds(
    messages: DataFrame, formats: Mapping[str, str], registry: DataFrame | None = None
) -> DataFrame:
    """Parse stored messages into keyed records and rejects, as "json" or "avro" per ``feed``."""

    def ingest_format(wire_format: str) -> DataFrame:
        feeds = [feed for feed in formats if formats[feed] == wire_format]
        feed_messages = messages.filter(F.col("feed").isin(feeds))
        if wire_format == "json":
            return ingest_json(feed_messages)
        return ingest_avro(
            feed_messages, load_referenced_schemas(registry, feed_messages)
        )

    return reduce(
        DataFrame.unionByName, map(ingest_format, dict.fromkeys(formats.values()))
    )

"""Normalize payloads for publishing as JSON by rendering binary data as readable text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.functions.binary import is_readable, render_binary, try_unbase64
from echoless.functions.wrappers import split_at_wrappers, render_unwrapped_json


def normalize_payload(records: DataFrame) -> DataFrame:
    """Replace the byte wrappers in the JSON ``payload``, and count them as ``replaced``.

    A payload without wrappers keeps its exact text.
    """
    split_payload = F.col("cut")
    return (
        records.withColumn("cut", split_at_wrappers(F.col("payload")))
        .withColumns(
            {
                "payload": F.coalesce(render_unwrapped_json(split_payload), "payload"),
                "replaced": F.coalesce(
                    F.array_size(split_payload["wrappers"]), F.lit(0)
                ),
            }
        )
        .drop("cut")
    )


def explode_wrappers(records: DataFrame) -> DataFrame:
    """Return one row per ``payload`` byte wrapper, with ``path``, ``form`` and ``rendered`` text.

    The form is "text" or "base64" depending on the rendering, or "invalid" for non-base64 data.
    """
    wrappers = split_at_wrappers(F.col("payload"))["wrappers"]
    decoded = F.col("decoded")
    readable = F.col("readable")
    return (
        records.select("*", F.inline(wrappers))
        .withColumn("decoded", try_unbase64(F.col("data")))
        .withColumn("readable", is_readable(decoded))
        .select(
            *records.columns,
            "path",
            F.when(readable, "text")
            .when(~readable, "base64")
            .otherwise("invalid")
            .alias("form"),
            F.coalesce(render_binary(decoded, readable), "data").alias("rendered"),
        )
    )

"""Models trained on deduplicated history: decline risk, merchant segments and feed volume."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoless.functions.times import HOUR_MS, period_number, plus_millis
from echoless.operators.payments import is_declined
from echoless.sources.folders import stash

_CATEGORICAL_FEATURES = ("currency", "country", "device_type")
_FEATURES = ("risk", "risk_unknown", *_CATEGORICAL_FEATURES)
# Standard deviation of the coefficient prior. It regularizes the per-point risk coefficient weakly
# and the categorical ones strongly, so a category affects the score only given enough evidence.
_COEFFICIENT_SPREAD = 0.1

# Kernel weights by hour offset, used to smooth the daily seasonality.
_SMOOTHING_WEIGHTS = {-2: 1, -1: 2, 0: 4, 1: 2, 2: 1}
_LEVEL_DAYS = 2


def train_decline_model(events: DataFrame) -> PipelineModel:
    """Fit a logistic regression predicting declines from risk score, currency, country and device.

    Rows with the same features and label are aggregated into one weighted row, so the history is
    scanned only once. Each class gets one extra example at average risk (Laplace smoothing), so the
    model is defined even if a class is missing from the history.
    """
    label = is_declined().cast("double").alias("label")
    observed = _with_risk_features(events).groupBy(*_FEATURES, label).count()
    pseudo_counts = events.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0D AS risk", "0D AS risk_unknown", "1L AS count"
    )
    train_df = stash(observed.unionByName(pseudo_counts, allowMissingColumns=True))
    total_weight = train_df.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=4096
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=1 / (total_weight * _COEFFICIENT_SPREAD**2),
        standardization=False,
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def score_declines(events: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``p_decline``. Null and unseen feature values are scored too; the status is not used."""
    scored = model.transform(_with_risk_features(events))
    return scored.select(
        *events.columns, vector_to_array("probability")[1].alias("p_decline")
    )


def assign_segments(
    df: DataFrame, feature_cols: Sequence[str], num_segments: int
) -> DataFrame:
    """Add a ``segment`` column by k-means clustering on the standardized features."""
    df = stash(df)
    if df.isEmpty():
        return df.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", seed=0),
    ]
    return Pipeline(stages=stages).fit(df).transform(df).select(*df.columns, "segment")


def forecast_day(
    messages: DataFrame, feeds: Sequence[str], day_start: datetime
) -> DataFrame:
    """Return the actual ``messages`` count and its ``forecast`` for each feed and hour of the day.

    The forecast uses only earlier messages: the feed's smoothed hour-of-day share over its full
    history, multiplied by its recent average daily volume.
    """
    hour, count = F.col("hour"), F.col("count")
    hour_offset = period_number("arrival_time", HOUR_MS) - period_number(
        F.lit(day_start), HOUR_MS
    )
    hourly_counts = (
        messages.groupBy("feed", hour_offset.alias("hour")).count().filter(hour < 24)
    )
    hour_spine = messages.sparkSession.range(24).select(
        F.explode(F.lit(list(feeds))).alias("feed"),
        F.col("id").alias("hour"),
        F.lit(0).alias("count"),
    )
    kernel = F.create_map(
        *(F.lit(number) for pair in _SMOOTHING_WEIGHTS.items() for number in pair)
    )
    is_unshifted = F.col("shift") == 0
    profile = (
        hourly_counts.unionByName(hour_spine)
        .select("*", F.explode(kernel).alias("shift", "weight"))
        .groupBy("feed", F.pmod(hour + F.col("shift"), F.lit(24)).alias("hour_of_day"))
        .agg(
            F.sum(F.when(is_unshifted & (hour >= 0), count)).alias("messages"),
            F.sum(
                F.when(is_unshifted & hour.between(-24 * _LEVEL_DAYS, -1), count)
            ).alias("recent"),
            F.sum(F.when(hour < 0, count * F.col("weight"))).alias("rhythm"),
        )
    )
    feed_window = Window.partitionBy("feed")
    hourly_share = F.col("rhythm") / F.sum("rhythm").over(feed_window)
    forecast = hourly_share * F.sum("recent").over(feed_window) / _LEVEL_DAYS
    return profile.select(
        "feed",
        plus_millis(F.lit(day_start), F.col("hour_of_day") * HOUR_MS).alias(
            "hour_start"
        ),
        "messages",
        F.coalesce(forecast, F.lit(0.0)).alias("forecast"),
    )


def _with_risk_features(events: DataFrame) -> DataFrame:
    """Centre the risk score. Flag scores not in 0 to 99 as missing and impute them as average."""
    has_score = F.col("risk_score").between(0, 99).eqNullSafe(True)
    centred = F.when(has_score, F.col("risk_score") - 50.0).otherwise(0.0)
    return events.withColumns(
        {"risk": centred, "risk_unknown": F.when(has_score, 0.0).otherwise(10.0)}
    )

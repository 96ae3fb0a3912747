"""Machine learning models trained on historical data."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.operators.models import (
    assign_segments,
    forecast_day,
    score_declines,
    train_decline_model,
)
from echoless.operators.payments import has_finite_amount, is_approved, is_declined
from echoless.plans.inputs import CUTOVER, JSON_FEEDS, distinct_events, read_raw_feeds
from echoless.sources.folders import create_workspace, stash

_MIN_AUTHORIZATIONS = 5


def decline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decline probability model on pre-cutover events, save it, and score later events."""
    labeled = stash(
        distinct_events(spark, data_dir).filter(is_approved() | is_declined())
    )
    is_history = F.col("event_time") < CUTOVER
    model_path = create_workspace(spark, "decline-model").path
    train_decline_model(labeled.filter(is_history)).save(model_path)
    scored = score_declines(labeled.filter(~is_history), PipelineModel.load(model_path))
    return scored.select(
        "auth_id", "event_time", is_declined().alias("declined"), "p_decline"
    )


def merchant_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster merchants with at least five authorizations by amount, risk and decline rate."""
    features = {
        "mean_log_amount": F.avg(F.log1p(F.abs("amount"))),
        "mean_risk": F.avg("risk_score"),
        "decline_share": F.avg(is_declined().cast("int")),
    }
    merchants = (
        distinct_events(spark, data_dir)
        .filter(has_finite_amount())
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("authorizations"),
            *(expr.alias(name) for name, expr in features.items())
        )
        .filter(F.col("authorizations") >= _MIN_AUTHORIZATIONS)
    )
    return assign_segments(merchants, list(features), segments)


def feed_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's forecast and actual hourly volume for the day after the cutover."""
    return forecast_day(read_raw_feeds(spark, data_dir), list(JSON_FEEDS), CUTOVER)

"""Model jobs over coin ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators.models import return_clusters, tick_anomalies
from quoteflow.operators.quotes import minute_bars
from quoteflow.plans.common import coin_usable


def tick_anomaly_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-token model of normal ticks learned on the first half of the span;
    every quote scored by the robust z-score of its log return."""
    return tick_anomalies(coin_usable(spark, base_dir))


def token_return_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens clustered by the correlation of their minute returns."""
    return return_clusters(minute_bars(coin_usable(spark, base_dir)))

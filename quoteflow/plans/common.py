"""Shared inputs of the jobs: decoded feeds and their accepted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.feeds import COIN, FLOOR, FeedSpec
from quoteflow.operators.ingest import accepted_rows, decode_feed
from quoteflow.operators.quotes import POSITION, usable_quotes
from quoteflow.session import spread
from quoteflow.sources.tables import read_table

TOPIC_TABLES = {"coin": "coin_msgs", "floor": "floor_msgs"}


def topic_records(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """The landed topic of ``feed``, dealt to more tasks if the session asks for it."""
    return spread(read_table(spark, base_dir, TOPIC_TABLES[feed]), POSITION)


def decoded(spark: SparkSession, base_dir: str, spec: FeedSpec, zone: str = "UTC") -> DataFrame:
    feed = "coin" if spec.name.startswith("coin") else "floor"
    return decode_feed(topic_records(spark, base_dir, feed), spec, zone)


def coin_decoded(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    return decoded(spark, base_dir, COIN, zone)


def floor_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return decoded(spark, base_dir, FLOOR)


def coin_accepted(spark: SparkSession, base_dir: str, keep=POSITION, zone: str = "UTC") -> DataFrame:
    """coin_ingest's rows with source columns ``keep`` in front."""
    return accepted_rows(coin_decoded(spark, base_dir, zone), COIN, keep)


def floor_accepted(spark: SparkSession, base_dir: str, keep=POSITION) -> DataFrame:
    return accepted_rows(floor_decoded(spark, base_dir), FLOOR, keep)


def coin_usable(spark: SparkSession, base_dir: str) -> DataFrame:
    return usable_quotes(coin_accepted(spark, base_dir))

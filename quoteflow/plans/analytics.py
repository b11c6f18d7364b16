"""Coin price analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions import utc_date_of_millis, utc_date_of_timestamp, utc_floor_millis
from quoteflow.operators import quotes as Q
from quoteflow.operators.audits import canonical_symbol, implied_fx
from quoteflow.operators.current import keep_latest
from quoteflow.operators.selection import heavy_hitters
from quoteflow.plans.archive import archive_backfill_merge
from quoteflow.plans.common import coin_accepted, coin_usable
from quoteflow.session import new_work_dir
from quoteflow.sinks.keyed import KeyedTable

# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def coin_ohlc_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute OHLC bars per token from usable quotes."""
    return Q.minute_bars(coin_usable(spark, base_dir))


def coin_latest_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current price table: per token the latest usable quote by quote time."""
    table = KeyedTable(spark, new_work_dir(spark, "coin_latest_price"), ["token_symbol"])
    return merge_latest_prices(table, coin_usable(spark, base_dir))


def merge_latest_prices(table: KeyedTable, quotes: DataFrame, batch_id: int | None = None) -> DataFrame:
    """The current-price table after a batch of usable quotes; see ``keep_latest`` for what a batch must hold."""
    keep_latest(table, quotes, ["web_time", "data_source", "coin2usd"], "quotes", batch_id)
    return table.rows("token_symbol string, ts long, web_time string, data_source string, coin2usd double, quotes long")


def coin_minute_ffill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regular one-minute price grid per token with the last close carried forward."""
    return Q.minute_grid_ffill(Q.minute_bars(coin_usable(spark, base_dir)))


def cross_source_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per token and minute, how far apart the data sources' mean prices are."""
    return Q.cross_source_spread(coin_usable(spark, base_dir)).select(
        "token_symbol", "minute", "sources", "low", "high", "spread")


def implied_fx_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily CNY per USD rate implied by quotes carrying both prices, per source."""
    return implied_fx(coin_accepted(spark, base_dir))


def coin_volatility_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily realized volatility per token from minute closes."""
    return Q.daily_volatility(Q.minute_bars(coin_usable(spark, base_dir))).select(
        "token_symbol", "day", "returns", "volatility")


def coin_ewma_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exponentially smoothed USD price per token, quote by quote."""
    return Q.ewma(coin_usable(spark, base_dir))


def price_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive quotes of a token whose price moves by more than half."""
    return Q.price_jumps(coin_usable(spark, base_dir))


def token_feed_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per token, stretches of more than 15 minutes without an accepted quote."""
    return Q.feed_gaps(coin_accepted(spark, base_dir))


def arrival_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles per data source and arrival day."""
    rows = coin_accepted(spark, base_dir, keep=("kafka_time",))
    delay = F.unix_millis("kafka_time") - F.col("ts")
    return (rows.withColumn("day", utc_date_of_timestamp(F.col("kafka_time")))
            .groupBy("data_source", "day")
            .agg(F.count("*").alias("rows"),
                 F.percentile_approx(delay, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("_p"))
            .select("data_source", "day", "rows", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
                    F.col("_p")[2].alias("p99")))


def distinct_quotes_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily distinct tokens and distinct (token, quote time) pairs."""
    rows = coin_accepted(spark, base_dir, keep=())
    pair = F.when(F.col("token_symbol").isNotNull(), F.struct("token_symbol", "web_time"))
    return (rows.withColumn("day", utc_date_of_millis(F.col("ts")))
            .groupBy("day")
            .agg(F.count("*").alias("rows"),
                 F.approx_count_distinct("token_symbol", 0.01).alias("tokens"),
                 F.approx_count_distinct(pair, 0.01).alias("quotes")))


def coin_price_quartiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily quartiles of USD price per token."""
    return (coin_usable(spark, base_dir).withColumn("day", utc_date_of_millis(F.col("ts")))
            .groupBy("token_symbol", "day")
            .agg(F.count("*").alias("quotes"),
                 F.percentile_approx("coin2usd", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"))
            .select("token_symbol", "day", "quotes", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def token_heavy_hitters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens carrying at least 1% of accepted quotes, found in one pass."""
    rows = coin_accepted(spark, base_dir, keep=())
    return heavy_hitters(rows, "token_symbol", support=0.01, slack=0.001, capacity=2_000)


def hourly_token_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour: rows, distinct tokens and distinct data sources quoted."""
    rows = coin_accepted(spark, base_dir, keep=())
    return (rows.withColumn("hour", utc_floor_millis(F.col("ts"), 3_600_000))
            .groupBy("hour")
            .agg(F.count("*").alias("rows"), F.count_distinct("token_symbol").alias("tokens"),
                 F.count_distinct("data_source").alias("sources")))


def coin_close_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily closes that quotes arriving after midnight changed: as known at the day's end, and final."""
    return Q.restated_closes(coin_accepted(spark, base_dir, keep=(*Q.POSITION, "kafka_time")))


def coin_price_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reference price per token and minute from all sources and the archive, under unified symbols."""
    return Q.reference_prices(archive_backfill_merge(spark, base_dir), canonical_symbol)

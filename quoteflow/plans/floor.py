"""NFT floor-price analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import floor as FL
from quoteflow.operators.current import CollectionHistory, keep_latest
from quoteflow.plans.common import coin_usable, floor_accepted
from quoteflow.session import new_work_dir
from quoteflow.sinks.keyed import KeyedTable


def floor_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current snapshot per collection: the latest by collection time."""
    table = KeyedTable(spark, new_work_dir(spark, "floor_latest_snapshot"), ["nft_slug"])
    return merge_latest_snapshots(table, floor_accepted(spark, base_dir))


def merge_latest_snapshots(table: KeyedTable, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
    """The current-snapshot table after a batch of floor rows; see ``keep_latest`` for what a batch must hold."""
    payload = ["data_collection_time", "nft_name", "nft_nativepaymentasset", "nft_floorprice", "nft_onedayvolume"]
    keep_latest(table, rows.where(F.col("nft_slug").isNotNull()), payload, "snapshots", batch_id)
    return table.rows("nft_slug string, ts long, data_collection_time string, nft_name string, nft_nativepaymentasset string, "
                      "nft_floorprice double, nft_onedayvolume double, snapshots long")


def floor_top_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily top ten collections by one-day volume of their last snapshot that day."""
    return FL.daily_top(floor_accepted(spark, base_dir), 10)


def floor_collection_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of collection name, payment asset and contract address."""
    history = CollectionHistory(spark, new_work_dir(spark, "floor_collection_history"))
    history.merge(floor_accepted(spark, base_dir))
    return history.current()


def floor_usd_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Floor snapshots valued in USD with the latest coin quote of their asset."""
    return FL.floor_in_usd(floor_accepted(spark, base_dir), coin_usable(spark, base_dir))


def floor_new_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each collection first appeared, and its name then."""
    return FL.first_appearance(floor_accepted(spark, base_dir))


def floor_snapshot_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per collection snapshot, with the number of deliveries."""
    return FL.snapshot_dedup(floor_accepted(spark, base_dir))


def floor_measure_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots whose measures break basic laws, one row per broken rule."""
    return FL.measure_violations(floor_accepted(spark, base_dir))


def floor_hash_addr_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses shared by collections and collections with several addresses."""
    return FL.address_conflicts(floor_accepted(spark, base_dir))


def floor_change_recompute(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-, seven- and thirty-day floor changes recomputed from history beside the supplied ones."""
    return FL.recompute_changes(floor_accepted(spark, base_dir))


def nft_market_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily index, from 100, of what all collections together are worth at their floor prices in US dollars."""
    valued = FL.floor_in_usd(floor_accepted(spark, base_dir), coin_usable(spark, base_dir), keep=["nft_totalsupply"])
    return FL.market_index(valued.withColumn("value", F.col("floor_usd") * F.col("nft_totalsupply")))

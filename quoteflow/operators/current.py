"""Tables kept current by merge: latest prices and snapshots, collection histories, and the value board."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators.floor import collection_history
from quoteflow.operators.quotes import POSITION, latest_by_key, merge_latest
from quoteflow.session import materialize
from quoteflow.sinks.keyed import KeyedTable

ORDER = ["ts", *POSITION]   # which of two rows of a key is the newer one


def keep_latest(table: KeyedTable, rows: DataFrame, payload: Sequence[str], count: str, batch_id: int | None = None) -> None:
    """Merge ``rows`` into a table of the newest row per key.

    A late row never replaces a newer one. ``count`` adds up the rows of all
    batches, so repeated deliveries of a record must come in one batch, and a
    batch that may be repeated needs a ``batch_id``.
    """
    key = table.keys[0]
    batch = latest_by_key(rows, key, ORDER, [*ORDER, *payload], count)
    table.merge(batch, lambda old, new: merge_latest(old, new, key, ORDER, count), batch_id)


class CollectionHistory:
    """The history of every collection's name, payment asset and contract address, in a table.

    A late snapshot can split a version, so the snapshots' attributes are kept
    too: the versions of the collections in a batch are derived again from
    theirs, and other blocks of both tables are neither read nor written.
    """

    ATTRIBUTES = ("nft_name", "nft_nativepaymentasset", "nft_hash_addr")

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.snapshots = KeyedTable(spark, f"{root}/snapshots", ["nft_slug", *POSITION], block_by=["nft_slug"])
        self.versions = KeyedTable(spark, f"{root}/versions", ["nft_slug", "version"], block_by=["nft_slug"])

    def merge(self, rows: DataFrame) -> None:
        """Add snapshots, in any order; those that came before change nothing."""
        batch = materialize(rows.where("nft_slug is not null").select("nft_slug", *ORDER, *self.ATTRIBUTES), "snapshots")
        self.snapshots.merge(batch)
        known = self.snapshots.matching(batch, ["nft_slug"])
        if known is not None:
            self.versions.merge(collection_history(known), lambda old, new: old.join(new, "nft_slug", "left_anti").unionByName(new))

    def current(self) -> DataFrame:
        return self.versions.rows("nft_slug string, version int, nft_name string, nft_nativepaymentasset string, "
                                  "nft_hash_addr string, valid_from long, valid_to long")


class ValueBoard:
    """What each collection is worth: its latest snapshot at its payment asset's latest price.

    Three tables hold the state: the latest price of each token, which
    collections are priced in each token, and the board itself. A batch updates
    the collections it has snapshots of and those priced in a token it quotes.
    Every step keeps the newest row, so batches may come in any order and again.
    """

    SNAPSHOT = ("nft_floorprice", "nft_nativepaymentasset", "nft_totalsupply")

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.prices = KeyedTable(spark, f"{root}/prices", ["token_symbol"])
        self.priced_in = KeyedTable(spark, f"{root}/priced-in", ["token_symbol", "nft_slug"], block_by=["token_symbol"])
        self.board = KeyedTable(spark, f"{root}/board", ["nft_slug"])

    @classmethod
    def events(cls, snapshots: DataFrame, quotes: DataFrame) -> DataFrame:
        """Accepted snapshots and usable quotes in one table, each in a column of its own."""
        kinds = {"snapshot": (snapshots, ("nft_slug", *ORDER, *cls.SNAPSHOT)), "quote": (quotes, ("token_symbol", *ORDER, "coin2usd"))}
        packed = {name: rows.select(F.struct(*columns).alias(name)) for name, (rows, columns) in kinds.items()}
        return packed["snapshot"].unionByName(packed["quote"], allowMissingColumns=True)

    def update(self, events: DataFrame) -> None:
        events = materialize(events, "board-events")
        quotes = events.where("quote is not null").select("quote.*")
        snapshots = events.where("snapshot is not null").select("snapshot.*")

        newest = lambda rows, key: latest_by_key(rows, key, ORDER, [c for c in rows.columns if c != key], "_rows").drop("_rows")
        self.prices.merge(newest(quotes, "token_symbol"), lambda old, new: newest(old.unionByName(new), "token_symbol"))
        latest = materialize(newest(snapshots, "nft_slug"), "board-snapshots")
        pairs = latest.select(F.col("nft_nativepaymentasset").alias("token_symbol"), "nft_slug")
        self.priced_in.merge(pairs.where("token_symbol is not null"))

        # A collection whose coin alone moved comes without a snapshot; the board has the one to value.
        moved = self.priced_in.matching(quotes, ["token_symbol"])
        touched = latest if moved is None else latest.unionByName(moved.select("nft_slug").distinct(), allowMissingColumns=True)
        self.board.merge(touched.select("nft_slug", *ORDER, *self.SNAPSHOT), lambda old, new: self._valued(
            newest(old.select(*new.columns).unionByName(new), "nft_slug").where("ts is not null")))

    def _valued(self, snapshots: DataFrame) -> DataFrame:
        prices = self.prices.current()
        if prices is None:
            prices = snapshots.sparkSession.createDataFrame([], "token_symbol string, ts long, coin2usd double")
        prices = prices.select(F.col("token_symbol").alias("nft_nativepaymentasset"), F.col("ts").alias("price_ts"), F.col("coin2usd").alias("asset_usd"))
        usd = F.col("nft_floorprice") * F.col("asset_usd")
        return (snapshots.join(prices, "nft_nativepaymentasset", "left")
                .select(*snapshots.columns, "price_ts", "asset_usd", usd.alias("floor_usd"), (usd * F.col("nft_totalsupply")).alias("value_usd")))

    def current(self) -> DataFrame:
        return self.board.rows("nft_slug string, ts long, nft_floorprice double, nft_nativepaymentasset string, nft_totalsupply double, "
                               "price_ts long, asset_usd double, floor_usd double, value_usd double").withColumnRenamed("ts", "floor_ts")

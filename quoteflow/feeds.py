"""Feed descriptions.

A feed is described by data, not code: its ordered input keys, which of them
are numeric, which key carries the quote time, whether missing numbers default
to 0.0, and where it is read from and written to. The coin and floor feeds are
two such descriptions run through the same transforms, in batch and streaming.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeedSpec:
    """Everything that differs between the price feeds."""

    name: str
    fields: tuple[str, ...]          # input keys, in record (and sink) order
    numeric: tuple[str, ...]         # subset of ``fields`` decoded as DOUBLE
    time_field: str                  # key that yields ``ts`` and ``date``
    default_nulls: bool              # missing numbers become 0.0
    topic: str
    group_id: str
    table: str
    transient: tuple[str, ...] = field(default=())   # dropped before writing

    @property
    def columns(self) -> list[str]:
        """Output columns in record order: the input keys, then ts and date, without the transient ones."""
        return [c for c in (*self.fields, "ts", "date") if c not in self.transient]

    @property
    def strings(self) -> tuple[str, ...]:
        return tuple(f for f in self.fields if f not in self.numeric)


# The coin price record: seven input keys, two of them prices.
COIN = FeedSpec(
    name="coin",
    fields=("get_time", "web_time", "get_time_day", "data_source", "token_symbol",
            "coin2rmb", "coin2usd"),
    numeric=("coin2rmb", "coin2usd"),
    time_field="web_time",
    default_nulls=True,
    topic="coin_price",
    group_id="dwd_coin_price",
    table="coin_price",
)

# The NFT floor-price record: sixteen input keys, ten of them measures.
# Column order is part of the sink contract: 30-day figures come before 7-day
# ones, and the 7-day volume comes before the 7-day change.
FLOOR = FeedSpec(
    name="floor",
    fields=("nft_createdata", "nft_name", "nft_slug", "nft_nativepaymentasset",
            "nft_floorprice", "nft_numowners", "nft_totalsupply",
            "nft_onedaychange", "nft_onedayvolume",
            "nft_thirtydaychange", "nft_thirtydayvolume",
            "nft_sevendayvolume", "nft_sevendaychange",
            "nft_totalvolume", "data_collection_time", "nft_hash_addr"),
    numeric=("nft_floorprice", "nft_numowners", "nft_totalsupply",
             "nft_onedaychange", "nft_onedayvolume",
             "nft_thirtydaychange", "nft_thirtydayvolume",
             "nft_sevendayvolume", "nft_sevendaychange", "nft_totalvolume"),
    time_field="data_collection_time",
    default_nulls=False,
    topic="opensea_floor_price",
    group_id="dwd_floor_price",
    table="floor_price",
)

# Replay of archived coin files: the coin record, but nothing is defaulted.
COIN_REPLAY = FeedSpec(
    name="coin_replay",
    fields=COIN.fields,
    numeric=COIN.numeric,
    time_field=COIN.time_field,
    default_nulls=False,
    topic=COIN.topic,
    group_id=COIN.group_id,
    table=COIN.table,
)

FEEDS = {"coin": COIN, "floor": FLOOR}

# Reasons a message is set aside, in the order they are tested.
REJECT_REASONS = ("malformed_json", "bad_number", "missing_time", "bad_time")

"""NFT floor-price analytics over typed floor rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.feeds import FLOOR
from quoteflow.functions import utc_date_of_millis
from quoteflow.operators.asof import asof_lookup
from quoteflow.operators.quotes import POSITION
from quoteflow.operators.sequence import previous_in_order
from quoteflow.session import materialize

DAY_MS = 86_400_000


def _valid(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def snapshot_dedup(rows: DataFrame) -> DataFrame:
    """One row per (slug, ts): the delivery with the largest (partition, offset), and the copy count."""
    rec = F.struct(*POSITION, *[F.col(c).alias(f"_c_{c}") for c in FLOOR.columns if c not in ("nft_slug", "ts")])
    agg = (rows.where(F.col("nft_slug").isNotNull())
           .groupBy("nft_slug", "ts").agg(F.max(rec).alias("_m"), F.count("*").alias("copies")))
    return agg.select(*[F.col(c) if c in ("nft_slug", "ts") else F.col("_m").getField(f"_c_{c}").alias(c)
                        for c in FLOOR.columns], "copies")


def first_appearance(rows: DataFrame) -> DataFrame:
    """Per collection: the first snapshot time, its UTC day, and its name then."""
    first = (rows.where(F.col("nft_slug").isNotNull())
             .groupBy("nft_slug").agg(F.min(F.struct("ts", *POSITION, "nft_name")).alias("_f")))
    return first.select("nft_slug", F.col("_f.ts").alias("first_ts"),
                        utc_date_of_millis(F.col("_f.ts")).alias("first_day"),
                        F.col("_f.nft_name").alias("nft_name"))


def daily_top(rows: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC day, the ``n`` collections with the largest one-day volume in their
    last snapshot of the day (ties by slug). The ranking window is per day over
    one row per collection, so it is bounded by the number of collections."""
    last = (rows.where(F.col("nft_slug").isNotNull())
            .withColumn("day", utc_date_of_millis(F.col("ts")))
            .groupBy("day", "nft_slug")
            .agg(F.max(F.struct("ts", *POSITION, "nft_name", "nft_onedayvolume", "nft_floorprice")).alias("_l")))
    ranked = (last.select("day", "nft_slug", "_l.nft_name", "_l.nft_onedayvolume", "_l.nft_floorprice")
              .where(_valid(F.col("nft_onedayvolume"))))
    w = Window.partitionBy("day").orderBy(F.col("nft_onedayvolume").desc(), F.col("nft_slug").asc())
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("day", "rank", "nft_slug", "nft_name", "nft_onedayvolume", "nft_floorprice"))


def collection_history(rows: DataFrame) -> DataFrame:
    """Slowly changing history (type 2) of each collection's name, payment asset
    and contract address: one row per period of unchanged values.

    The change test needs the previous snapshot of the same slug; it comes from
    a scan in slices of the time so a busy collection is spread over tasks. Only
    change rows, a small table, are then numbered per slug.
    """
    attrs = ["nft_name", "nft_nativepaymentasset", "nft_hash_addr"]
    base = (rows.where(F.col("nft_slug").isNotNull() & F.col("ts").isNotNull())
            .select("nft_slug", "ts", *POSITION, *attrs))
    with_prev = previous_in_order(base, ["nft_slug"], ["ts", *POSITION], attrs)
    first = F.col("prev_ts").isNull()
    changed = F.lit(False)
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"prev_{a}"))
    starts = with_prev.where(first | changed).select("nft_slug", "ts", *POSITION, *attrs)
    w = Window.partitionBy("nft_slug").orderBy("ts", *POSITION)
    return (starts.select("nft_slug", F.row_number().over(w).cast("int").alias("version"), *attrs,
                          F.col("ts").alias("valid_from"), F.lead("ts").over(w).alias("valid_to")))


def merge_history(history: DataFrame, landed: DataFrame, batch: DataFrame) -> DataFrame:
    """``history`` after ``batch`` has arrived; ``landed`` holds the snapshots merged before.

    A late snapshot can split a version that is stored as one row, so the
    history of every collection in the batch is derived again from its own
    snapshots. Other collections keep their rows. Batches may come in any order
    and more than once."""
    touched = batch.select("nft_slug").distinct()
    columns = ["nft_slug", "ts", *POSITION, "nft_name", "nft_nativepaymentasset", "nft_hash_addr"]
    known = landed.select(*columns).join(touched, "nft_slug", "left_semi")
    fresh = collection_history(known.unionByName(batch.select(*columns)))
    return history.join(touched, "nft_slug", "left_anti").unionByName(fresh)


def measure_violations(rows: DataFrame) -> DataFrame:
    """One row per snapshot and broken rule: volume_order, owners_over_supply,
    negative, fractional_count. Nulls and NaN break no rule."""
    def v(c: str) -> Column:
        return F.col(c)
    vols = ["nft_onedayvolume", "nft_sevendayvolume", "nft_thirtydayvolume", "nft_totalvolume"]
    order_broken = F.lit(False)
    for a, b in zip(vols, vols[1:]):
        order_broken = order_broken | (_valid(v(a)) & _valid(v(b)) & (v(a) > v(b)))
    owners, supply = v("nft_numowners"), v("nft_totalsupply")
    over = _valid(owners) & _valid(supply) & (owners > supply)
    negative = F.lit(False)
    for c in ["nft_floorprice", "nft_numowners", "nft_totalsupply", *vols]:
        negative = negative | (_valid(v(c)) & (v(c) < 0))
    fractional = F.lit(False)
    for c in [owners, supply]:
        fractional = fractional | (_valid(c) & (F.abs(c) < F.lit(float("inf"))) & (c % 1 != 0))
    rules = F.array(
        F.when(order_broken, F.lit("volume_order")),
        F.when(over, F.lit("owners_over_supply")),
        F.when(negative, F.lit("negative")),
        F.when(fractional, F.lit("fractional_count")),
    )
    return (rows.select(*POSITION, "nft_slug", "ts", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")))


def address_conflicts(rows: DataFrame) -> DataFrame:
    """Contract addresses (lower-cased) reported for two or more slugs, and slugs
    reported with two or more addresses; ``others`` sorted, ``rows`` counted."""
    base = (rows.where(F.col("nft_slug").isNotNull() & F.col("nft_hash_addr").isNotNull())
            .select("nft_slug", F.lower("nft_hash_addr").alias("addr")))
    pairs = base.groupBy("addr", "nft_slug").count()
    by_addr = (pairs.groupBy("addr").agg(F.array_sort(F.collect_list("nft_slug")).alias("others"),
                                         F.sum("count").alias("rows"))
               .where(F.size("others") >= 2)
               .select(F.lit("addr").alias("kind"), F.col("addr").alias("value"), "others", "rows"))
    by_slug = (pairs.groupBy("nft_slug").agg(F.array_sort(F.collect_list("addr")).alias("others"),
                                             F.sum("count").alias("rows"))
               .where(F.size("others") >= 2)
               .select(F.lit("slug").alias("kind"), F.col("nft_slug").alias("value"), "others", "rows"))
    return by_addr.unionByName(by_slug).withColumn("rows", F.col("rows").cast("long"))


def floor_in_usd(floor_rows: DataFrame, quotes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Value each floor snapshot with the latest usable quote of its payment asset
    at or before the snapshot time (ties to the larger price). ``keep`` names further columns to return."""
    probes = floor_rows.where(F.col("nft_floorprice").isNotNull() & F.col("nft_nativepaymentasset").isNotNull()
                              ).select(*POSITION, "nft_slug", "ts", "nft_floorprice", "nft_nativepaymentasset", *keep)
    # Only the highest price per (token, ts) can ever match: reduce first.
    facts = quotes.groupBy("token_symbol", "ts").agg(F.max("coin2usd").alias("coin2usd"))
    m = asof_lookup(probes, "nft_nativepaymentasset", "ts", facts, "token_symbol", "ts",
                    ["coin2usd"], ["coin2usd"], alias="_q")
    return m.select(*POSITION, "nft_slug", "ts", "nft_floorprice", "nft_nativepaymentasset",
                    F.col("_q.coin2usd").alias("asset_usd"), F.col("_q.ts").alias("quote_ts"),
                    (F.col("nft_floorprice") * F.col("_q.coin2usd")).alias("floor_usd"), *keep)


def market_index(valued: DataFrame) -> DataFrame:
    """Chained daily index of the collections' total ``value``, 100 on the first day.

    A collection keeps its last value on days without one, so a day's total is
    the one before plus the changes of the collections valued that day; no
    row per collection and day is made. Collections valued for the first time
    join the total but not that day's change of the index.
    """
    value = F.col("value")
    usable = valued.where(F.col("nft_slug").isNotNull() & _valid(value) & (value > 0) & (value < F.lit(float("inf"))))
    daily = (usable.groupBy("nft_slug", utc_date_of_millis(F.col("ts")).alias("day"))
             .agg(F.max(F.struct("ts", *POSITION, "value")).getField("value").alias("value")))
    before = F.lag("value").over(Window.partitionBy("nft_slug").orderBy("day"))
    days = (daily.withColumn("before", before).groupBy("day")
            .agg(F.count_if(F.col("before").isNull()).alias("joined"),
                 F.sum(F.when(F.col("before").isNull(), value).otherwise(0.0)).alias("entered"),
                 F.sum(F.when(F.col("before").isNotNull(), value - F.col("before")).otherwise(0.0)).alias("moved")))
    # One row per day from here on, so the windows over all days are small.
    so_far = Window.orderBy("day")
    totals = days.select("day", "moved", F.sum("joined").over(so_far).alias("collections"),
                         F.sum(F.col("entered") + F.col("moved")).over(so_far).alias("market_usd"))
    start = F.lag("market_usd").over(so_far)
    ratios = totals.withColumn("ratio", F.coalesce((start + F.col("moved")) / start, F.lit(1.0)))
    return ratios.select("day", "collections", "market_usd", (100 * F.product("ratio").over(so_far)).alias("index_value"))


def recompute_changes(rows: DataFrame, horizons: dict[str, int] | None = None) -> DataFrame:
    """Recompute one-, seven- and thirty-day floor changes from snapshot history
    and set them beside the supplied figures.

    For each snapshot, the reference floor price is the collection's latest
    snapshot at or before ts - horizon (an as-of lookup); the recomputed change
    is floor / reference - 1. Supplied changes are passed through, and
    ``*_diff`` is recomputed minus supplied.
    """
    horizons = horizons or {"onedaychange": DAY_MS, "sevendaychange": 7 * DAY_MS, "thirtydaychange": 30 * DAY_MS}
    snaps = (rows.where(F.col("nft_slug").isNotNull() & _valid(F.col("nft_floorprice")) & F.col("ts").isNotNull())
             .groupBy("nft_slug", "ts").agg(F.max(F.struct(*POSITION, "nft_floorprice", "nft_onedaychange",
                                                              "nft_sevendaychange", "nft_thirtydaychange")).alias("_s"))
             .select("nft_slug", "ts", "_s.*"))
    snaps = materialize(snaps)
    facts = snaps.select("nft_slug", F.col("ts").alias("ref_ts"), F.col("nft_floorprice").alias("ref_floor"))
    out = snaps
    for name, ms in horizons.items():
        probes = out.withColumn("_probe_ts", F.col("ts") - F.lit(ms))
        m = asof_lookup(probes, "nft_slug", "_probe_ts", facts, "nft_slug", "ref_ts", [], ["ref_floor"], alias="_r")
        # A reference floor of 0 gives null, not a division error.
        change = F.try_divide(F.col("nft_floorprice"), F.col("_r.ref_floor")) - 1
        out = m.withColumn(f"recomputed_{name}", change).drop("_r", "_probe_ts")
    cols = ["nft_slug", "ts", *POSITION, "nft_floorprice"]
    for name in horizons:
        cols += [F.col(f"nft_{name}").alias(f"supplied_{name}"), f"recomputed_{name}",
                 (F.col(f"recomputed_{name}") - F.col(f"nft_{name}")).alias(f"{name}_diff")]
    return out.select(*cols)

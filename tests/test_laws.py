"""Merge laws and remaining brute-force checks."""

from __future__ import annotations

import dataclasses
import math

import pandas as pd
from pyspark.sql import functions as F

from quoteflow.feeds import COIN
from quoteflow.operators.floor import collection_history, merge_history
from quoteflow.operators.ingest import accepted_rows, decode_feed
from quoteflow.operators.quotes import POSITION, latest_by_key, merge_latest, usable_quotes
from quoteflow.plans import analytics, audits, floor
from quoteflow.plans.common import coin_accepted, floor_accepted, topic_records
from quoteflow.session import new_work_dir
from quoteflow.sinks.keyed import position_table
from tests.brute import ohlc
from tests.frames import assert_same_rows
from tests.reference_decoder import parse_object


def test_latest_price_merge_law(spark, sf001):
    quotes = usable_quotes(coin_accepted(spark, sf001))
    payload = ["ts", "web_time", "data_source", "coin2usd"]
    whole = latest_by_key(quotes, "token_symbol", ["ts", *POSITION], [*payload, *POSITION], "quotes")
    a, b, c = quotes.randomSplit([0.3, 0.3, 0.4], seed=11)
    parts = [latest_by_key(x, "token_symbol", ["ts", *POSITION], [*payload, *POSITION], "quotes") for x in (a, b, c)]
    merged = merge_latest(merge_latest(parts[2], parts[0], "token_symbol", ["ts", *POSITION], "quotes"),
                          parts[1], "token_symbol", ["ts", *POSITION], "quotes")
    assert_same_rows(merged.toPandas(), whole.toPandas())
    assert_same_rows(whole.select("token_symbol", *payload, "quotes").toPandas(),
                     analytics.coin_latest_price(spark, sf001).toPandas())


def test_history_merges_in_any_order(spark):
    # Made-up snapshots: b at 20 lies late between two equal ones, two share the time 40, and d has no slug.
    names = [("x", 10, "a"), ("x", 30, "a"), ("x", 20, "b"), ("x", 40, "c"), ("x", 40, "a"), ("y", 5, "a"), ("y", 6, None), (None, 7, "d")]
    schema = "nft_slug string, ts long, nft_name string, nft_nativepaymentasset string, nft_hash_addr string, kafka_partition int, kafka_offset long"
    rows = [(slug, ts, name, "ETH", None, 0, i) for i, (slug, ts, name) in enumerate(names)]
    whole = collection_history(spark.createDataFrame(rows, schema)).toPandas()
    assert len(whole) == 7
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0, 1]):
        landed = spark.createDataFrame([], schema)
        history = collection_history(landed)
        for part in order:
            batch = spark.createDataFrame(rows[part::3], schema)
            history = spark.createDataFrame(merge_history(history, landed, batch).collect(), history.schema)
            landed = landed.unionByName(batch)
        assert_same_rows(history.toPandas(), whole)


def test_recomputed_floor_changes(spark, sf001):
    rows = floor_accepted(spark, sf001).select("nft_slug", "ts", *POSITION, "nft_floorprice", "nft_onedaychange").toPandas()
    known = rows[rows.nft_slug.notna() & rows.nft_floorprice.notna()].sort_values(["ts", *POSITION])
    by_slug = {slug: dict(zip(g.ts, g.nft_floorprice)) for slug, g in known.groupby("nft_slug")}
    got = floor.floor_change_recompute(spark, sf001).toPandas()
    assert len(got) == sum(map(len, by_slug.values()))
    compared = 0
    for r in got.itertuples():
        prices = by_slug[r.nft_slug]
        assert r.nft_floorprice == prices[r.ts]
        for days, value in ((1, r.recomputed_onedaychange), (7, r.recomputed_sevendaychange)):
            before = max((t for t in prices if t <= r.ts - days * 86_400_000), default=None)
            if before is None or prices[before] == 0:
                assert pd.isna(value)
            else:
                compared += 1
                assert math.isclose(value, prices[r.ts] / prices[before] - 1, rel_tol=1e-9, abs_tol=1e-12)
    assert compared


def test_transient_fields_are_not_written(spark, sf001):
    spec = dataclasses.replace(COIN, transient=("get_time_day",))
    rows = accepted_rows(decode_feed(topic_records(spark, sf001, "coin"), spec), spec)
    assert rows.columns == [c for c in COIN.columns if c != "get_time_day"]
    assert rows.count() == coin_accepted(spark, sf001).count()


def test_volatility_brute(spark, odd_dir):
    acc = coin_accepted(spark, odd_dir).toPandas()
    bars = ohlc(acc)
    bars["day"] = bars.minute.dt.date
    rows = []
    for (tok, day), g in bars.groupby(["token_symbol", "day"]):
        c = list(g.sort_values("minute").close)
        r = [math.log(b / a) for a, b in zip(c, c[1:])]
        if len(r) >= 2:
            mu = sum(r) / len(r)
            rows.append((tok, day, len(r), math.sqrt(sum((x - mu) ** 2 for x in r) / (len(r) - 1))))
    exp = pd.DataFrame(rows, columns=["token_symbol", "day", "returns", "volatility"])
    assert_same_rows(analytics.coin_volatility_daily(spark, odd_dir), exp)


def test_schema_drift_brute(spark, odd_dir):
    from quoteflow.feeds import FLOOR
    from quoteflow.plans.common import decoded
    rows = []
    for feed, spec in (("coin", COIN), ("floor", FLOOR)):
        d = decoded(spark, odd_dir, spec).select("kafka_time", "value", "reject_reason").toPandas()
        d = d[d.reject_reason.isna() | (d.reject_reason != "malformed_json")]
        counts = {}
        for r in d.itertuples():
            day = pd.Timestamp(r.kafka_time).date()
            for k in set(parse_object(r.value)):
                if k not in spec.fields:
                    counts[(day, k)] = counts.get((day, k), 0) + 1
        lower = {f.lower() for f in spec.fields}
        rows += [(feed, day, k, n, k.lower() in lower) for (day, k), n in counts.items()]
    exp = pd.DataFrame(rows, columns=["feed", "day", "key_name", "messages", "case_variant"])
    assert_same_rows(audits.schema_drift_keys(spark, odd_dir), exp)


def test_results_ignore_session_time_zone(spark, sf001):
    def rows(df):
        return sorted(map(tuple, df.select(*[F.unix_millis(F.col(c)).alias(c) if t == "timestamp"
                                             else F.col(c).cast("string").alias(c) for c, t in df.dtypes]).collect()),
                      key=repr)
    before = spark.conf.get("spark.sql.session.timeZone")
    jobs = [analytics.coin_ohlc_minute, analytics.arrival_delay_quantiles, audits.time_text_anomalies,
            analytics.hourly_token_coverage]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = [rows(j(spark, sf001)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == [rows(j(spark, sf001)) for j in jobs]


def test_blocked_upsert_replaces_inserts_and_keeps_untouched(spark):
    table = position_table(spark, new_work_dir(spark, "t_blocked"), block_size=10)
    schema = "kafka_partition int, kafka_offset long, v string"
    table.merge(spark.createDataFrame([(0, 1, "a"), (0, 15, "b"), (1, 3, "c")], schema))
    table.merge(spark.createDataFrame([(0, 15, "B"), (0, 27, "d"), (0, 27, "d")], schema))
    got = sorted(tuple(r) for r in table.current().collect())
    assert got == [(0, 1, "a"), (0, 15, "B"), (0, 27, "d"), (1, 3, "c")]
    table.merge(spark.createDataFrame([(0, 15, "B"), (0, 27, "d")], schema))
    assert sorted(tuple(r) for r in table.current().collect()) == got

"""Scans in the order of time, on made-up quotes of which nine in ten are one token's within a minute."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quoteflow.operators.asof import asof_lookup
from quoteflow.operators.quotes import ewma
from quoteflow.operators.sequence import SLICE, previous_in_order, running_max_before, with_slices

START = 1_771_200_000_000
SCHEMA = "token_symbol string, kafka_partition int, kafka_offset long, ts long, coin2usd double"


@pytest.fixture(scope="module")
def quotes(spark):
    rnd = random.Random(2)
    rows = [("HOT", 0, i, START + rnd.randrange(60_000), rnd.uniform(1, 9)) for i in range(9_000)]
    rows += [(rnd.choice(["a", "b"]), 1, i, START + rnd.randrange(30 * 86_400_000), rnd.uniform(1, 9)) for i in range(1_000)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def in_order(quotes) -> pd.DataFrame:
    return quotes.toPandas().sort_values(["token_symbol", "ts", "kafka_partition", "kafka_offset"])


def by_position(df, column: str) -> dict:
    return {(r[0], r[1]): r[2] for r in df.select("kafka_partition", "kafka_offset", column).collect()}


def test_a_burst_is_spread_over_slices(quotes):
    sizes = with_slices(quotes, "ts", 20).groupBy("token_symbol", SLICE).count().toPandas()
    assert sizes["count"].max() < 1.5 * 10_000 / 20
    assert sizes["count"].sum() == 10_000


def test_slices_of_odd_columns(spark):
    rows = spark.createDataFrame([(None,), (5,), (5,)], "ts long")
    assert {(r.ts, r[SLICE] is None) for r in with_slices(rows, "ts").collect()} == {(None, True), (5, False)}
    for none in (rows.limit(0), rows.where("ts is null")):
        assert all(r[SLICE] is None for r in with_slices(none, "ts").collect())


def test_previous_and_running_maximum(quotes):
    expected = in_order(quotes)
    expected["before"] = expected.groupby("token_symbol").coin2usd.shift()
    expected["most"] = expected.groupby("token_symbol").coin2usd.cummax().groupby(expected.token_symbol).shift()
    order = ["ts", "kafka_partition", "kafka_offset"]
    before = by_position(previous_in_order(quotes, ["token_symbol"], order, ["coin2usd"], slices=20), "prev_coin2usd")
    most = by_position(running_max_before(quotes, ["token_symbol"], order, "coin2usd", "most", slices=20), "most")
    assert len(before) == len(most) == 10_000
    for r in expected.itertuples():
        at = r.kafka_partition, r.kafka_offset
        assert (before[at], most[at]) == (None if pd.isna(r.before) else r.before, None if pd.isna(r.most) else r.most)


def test_smoothed_prices(quotes):
    got, last = by_position(ewma(quotes, 0.1, slices=20), "ewma"), {}
    assert len(got) == 10_000
    for r in in_order(quotes).itertuples():
        last[r.token_symbol] = 0.1 * r.coin2usd + 0.9 * last.get(r.token_symbol, r.coin2usd)
        assert got[r.kafka_partition, r.kafka_offset] == pytest.approx(last[r.token_symbol], rel=1e-9)


def test_lookup_of_the_latest_fact(spark, quotes):
    facts = quotes.where("kafka_offset % 3 = 0").groupBy("token_symbol", "ts").agg(F.max("coin2usd").alias("usd")).withColumnRenamed("ts", "at")
    odd = spark.createDataFrame([("HOT", 2, 0, None, 1.0), (None, 2, 1, START, 1.0), ("new", 2, 2, START, 1.0)], SCHEMA)
    probes = quotes.where("kafka_offset % 3 = 1").unionByName(odd)
    got = asof_lookup(probes, "token_symbol", "ts", facts, "token_symbol", "at", [], ["usd"], slices=20)
    known = facts.toPandas().sort_values("at")
    asked = probes.where("kafka_partition < 2").toPandas().sort_values("ts")
    expected = pd.merge_asof(asked, known, left_on="ts", right_on="at", by="token_symbol")
    found = by_position(got.withColumn("usd", F.col("match.usd")), "usd")
    assert len(found) == len(asked) + 3 and all(found[2, i] is None for i in range(3))
    for r in expected.itertuples():
        assert found[r.kafka_partition, r.kafka_offset] == (None if pd.isna(r.usd) else r.usd)

"""Hand-written edge cases for the coin and floor decoders."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteflow.feeds import COIN, COIN_REPLAY, FLOOR
from quoteflow.functions import wall_clock_millis
from quoteflow.operators.ingest import decode_feed
from tests.reference_decoder import wall_millis

W = '"web_time":"2024-03-05 06:07:08"'
TS = 1709618828000

# (line, reason, coin2usd, ts, date); None reason means accepted.
COIN_CASES = [
    ('{%s,"coin2usd":"12.50"}' % W, None, 12.5, TS, "2024-03-05"),
    ('{%s,"coin2usd":12.5}' % W, None, 12.5, TS, "2024-03-05"),
    ('{%s,"coin2usd":null}' % W, None, 0.0, TS, "2024-03-05"),
    ('{%s,"coin2usd":""}' % W, None, 0.0, TS, "2024-03-05"),
    ('{%s,"coin2usd":"null"}' % W, None, 0.0, TS, "2024-03-05"),
    ('{%s,"coin2usd":"1,234.5"}' % W, None, 1234.5, TS, "2024-03-05"),
    ('{%s,"coin2usd":"-3"}' % W, None, -3.0, TS, "2024-03-05"),
    ('{%s,"coin2usd":"1.5e-3"}' % W, None, 0.0015, TS, "2024-03-05"),
    ('{%s,"ts":1,"date":"x","extra":7}' % W, None, 0.0, TS, "2024-03-05"),
    ("{web_time:'2024-03-05 06:07:08'}", None, 0.0, TS, "2024-03-05"),
    ('{/* note */"web_time":"2024-03-05 06:07:08"}', None, 0.0, TS, "2024-03-05"),
    ('{"web_time":"2024-03-05 06:07:08"} trailing text', None, 0.0, TS, "2024-03-05"),
    ('{"web_time":"2024-3-5 6:7:8"}', None, 0.0, TS, "2024-3-5"),
    ('{"web_time":"2024-03-05 06:07:08.999"}', None, 0.0, TS, "2024-03-05"),
    ('{"web_time":"2024-03-05 06:07:08 +08:00"}', None, 0.0, TS, "2024-03-05"),
    ('{"web_time":"2023-02-30 00:00:00"}', None, 0.0, 1677715200000, "2023-02-30"),
    ('{"web_time":" 2024-03-05 06:07:08"}', None, 0.0, TS, ""),
    ('{%s,"Coin2USD":"5"}' % W, None, 0.0, TS, "2024-03-05"),
    ('{%s,"coin2usd":"abc"}' % W, "bad_number", None, None, None),
    ('{%s,"coin2rmb":"$12"}' % W, "bad_number", None, None, None),
    ('{"coin2usd":"abc"}', "bad_number", None, None, None),
    ('{}', "missing_time", None, None, None),
    ('{"web_time":null}', "missing_time", None, None, None),
    ('{"web_time":"2024-03-05"}', "bad_time", None, None, None),
    ('{"web_time":"2024-03-05T06:07:08"}', "bad_time", None, None, None),
    ('{"web_time":"n/a"}', "bad_time", None, None, None),
    ('{"web_time":1709618828000}', "bad_time", None, None, None),
    ('{"web_time":', "malformed_json", None, None, None),
    ('{"web_time":"2024-03-05 06:07:08",}', "malformed_json", None, None, None),
    ('[{"web_time":"2024-03-05 06:07:08"}]', "malformed_json", None, None, None),
    ("null", "malformed_json", None, None, None),
    ("", "malformed_json", None, None, None),
    ("   ", "malformed_json", None, None, None),
    (None, "malformed_json", None, None, None),
]


def test_coin_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(COIN_CASES)], "kafka_offset long, value string")
    got = {r["kafka_offset"]: r for r in decode_feed(df, COIN).collect()}
    for i, (line, reason, usd, ts, date) in enumerate(COIN_CASES):
        r = got[i]
        assert r["reject_reason"] == reason, line
        if reason is None:
            assert (r["coin2usd"], r["ts"], r["date"]) == (usd, ts, date), line


def test_nan_price_is_kept(spark):
    df = spark.createDataFrame([('{%s,"coin2usd":"NaN"}' % W,)], "value string")
    r = decode_feed(df, COIN).first()
    assert r["reject_reason"] is None and r["coin2usd"] != r["coin2usd"]


def test_replay_keeps_null_prices(spark):
    df = spark.createDataFrame([('{%s}' % W,)], "value string")
    r = decode_feed(df, COIN_REPLAY).first()
    assert r["coin2usd"] is None and r["coin2rmb"] is None


def test_zone_shifts_ts(spark):
    df = spark.createDataFrame([('{%s}' % W,)], "value string")
    r = decode_feed(df, COIN, zone="Asia/Shanghai").first()
    assert r["ts"] == TS - 28_800_000 and r["date"] == "2024-03-05"


def test_result_ignores_session_zone(spark):
    df = spark.createDataFrame([('{%s}' % W,)], "value string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r1 = decode_feed(df, COIN, zone="Asia/Shanghai").first()
        r2 = decode_feed(df, COIN).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r1["ts"] == TS - 28_800_000 and r2["ts"] == TS


FLOOR_CASES = [
    ('{"data_collection_time":"2024-03-05 06:07:08"}', None),
    ('{"data_collection_time":"2024-03-05 06:07:08","nft_floorprice":"abc"}', "bad_number"),
    ('{"data_collection_time":1709618828000}', "bad_time"),
    ('{"data_collection_time":"2024-03-05 06:07:08","nft_createdata":"not a date"}', None),
    ('{%s}' % W, "missing_time"),
]


def test_floor_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(FLOOR_CASES)], "kafka_offset long, value string")
    got = {r["kafka_offset"]: r for r in decode_feed(df, FLOOR).collect()}
    for i, (line, reason) in enumerate(FLOOR_CASES):
        assert got[i]["reject_reason"] == reason, line
    first = got[0]
    assert first["ts"] == TS and all(first[c] is None for c in FLOOR.numeric)


def test_floor_keys_in_any_order_land_in_their_columns(spark):
    values = {c: float(i + 1) for i, c in enumerate(FLOOR.numeric)}
    body = ",".join(f'"{k}":{v}' for k, v in reversed(list(values.items())))
    df = spark.createDataFrame([('{%s,"data_collection_time":"2024-03-05 06:07:08"}' % body,)], "value string")
    r = decode_feed(df, FLOOR).first()
    assert [r[c] for c in FLOOR.numeric] == list(values.values())
    assert list(decode_feed(df, FLOOR).select(*FLOOR.columns).columns) == FLOOR.columns


def test_message_is_parsed_once(spark):
    df = spark.createDataFrame([('{%s}' % W,)], "value string")
    plan = decode_feed(df, COIN).where(F.col("reject_reason").isNull())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


@settings(max_examples=40, deadline=None)
@given(st.integers(1000, 9999), st.integers(0, 99), st.integers(0, 99), st.integers(0, 99),
       st.integers(0, 99), st.integers(0, 99), st.booleans())
def test_lenient_time_arithmetic(spark, y, mo, d, h, mi, s, pad):
    fmt = "{:04d}-{:02d}-{:02d} {:02d}:{:02d}:{:02d}" if pad else "{}-{}-{} {}:{}:{}"
    text = fmt.format(y, mo, d, h, mi, s)
    got = spark.range(1).select(wall_clock_millis(F.lit(text)).alias("t")).first()["t"]
    assert got == wall_millis(text)


@pytest.mark.parametrize("text", ["2024-03-05", "24-03-05 01:02:03", "2024-03-05 01:02:034", "x2024-03-05 01:02:03"])
def test_not_a_time(spark, text):
    assert spark.range(1).select(wall_clock_millis(F.lit(text)).alias("t")).first()["t"] is None

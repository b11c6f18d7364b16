"""Distributed jobs agree with brute-force pandas versions on small landed tables."""

from __future__ import annotations

import pandas as pd
import pytest

from quoteflow.plans import analytics, audits, floor
from quoteflow.plans.common import coin_accepted, floor_accepted
from quoteflow.sources.tables import read_table
from tests import brute
from tests.frames import assert_same_rows

BASES = ["sf001", "odd_dir"]


@pytest.fixture(scope="module", params=BASES)
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def coin_pdf(spark, base):
    return coin_accepted(spark, base, keep=("kafka_partition", "kafka_offset", "kafka_time", "msg_key")).toPandas()


@pytest.fixture(scope="module")
def floor_pdf(spark, base):
    return floor_accepted(spark, base).toPandas()


def test_ohlc(spark, base, coin_pdf):
    assert_same_rows(analytics.coin_ohlc_minute(spark, base), brute.ohlc(coin_pdf))


def test_latest_price(spark, base, coin_pdf):
    assert_same_rows(analytics.coin_latest_price(spark, base), brute.latest_price(coin_pdf))


def test_ewma(spark, base, coin_pdf):
    assert_same_rows(analytics.coin_ewma_price(spark, base), brute.ewma(coin_pdf))


def test_price_jumps(spark, base, coin_pdf):
    assert_same_rows(analytics.price_jump_alerts(spark, base), brute.jumps(coin_pdf))


def test_feed_gaps(spark, base, coin_pdf):
    assert_same_rows(analytics.token_feed_gaps(spark, base), brute.gaps(coin_pdf))


def test_implied_fx(spark, base, coin_pdf):
    assert_same_rows(analytics.implied_fx_rate(spark, base), brute.implied_fx(coin_pdf))


def test_late_rows(spark, base, coin_pdf):
    assert_same_rows(audits.late_row_report(spark, base), brute.late_rows(coin_pdf))


def test_symbol_variants(spark, base, coin_pdf):
    assert_same_rows(audits.coin_symbol_variants(spark, base), brute.symbol_variants(coin_pdf))


def test_collection_history(spark, base, floor_pdf):
    assert_same_rows(floor.floor_collection_history(spark, base), brute.history(floor_pdf))


def test_floor_usd_asof(spark, base, floor_pdf, coin_pdf):
    assert_same_rows(floor.floor_usd_asof(spark, base), brute.asof_usd(floor_pdf, coin_pdf))


def test_commit_gaps(spark, base):
    log = read_table(spark, base, "commit_log").toPandas()
    assert_same_rows(audits.commit_log_gaps(spark, base), brute.commit_gaps(log))


def test_ffill_small(spark, sf001, coin_pdf):
    bars = brute.ohlc(coin_pdf)
    # keep the grid small: three tokens with the shortest spans
    spans = bars.groupby("token_symbol").minute.agg(lambda m: m.max() - m.min()).sort_values()
    toks = list(spans.index[:3])
    from quoteflow.operators.quotes import minute_grid_ffill
    sbars = spark.createDataFrame(bars[bars.token_symbol.isin(toks)])
    assert_same_rows(minute_grid_ffill(sbars), brute.ffill(bars[bars.token_symbol.isin(toks)]))


def test_source_freshness_median(spark, base, coin_pdf):
    got = audits.source_freshness(spark, base).toPandas()
    delay = (coin_pdf.kafka_time.astype("int64") // 1000 if str(coin_pdf.kafka_time.dtype).endswith("[us]")
             else (coin_pdf.kafka_time - pd.Timestamp(0)).dt.total_seconds().mul(1000).round().astype("int64")) - coin_pdf.ts
    exp = {}
    for src, g in delay.groupby(coin_pdf.data_source.fillna("<null>")):
        exp[src] = (len(g), brute.lower_median(list(g)))
    for r in got.itertuples():
        key = "<null>" if r.data_source is None else r.data_source
        assert exp[key] == (r.rows, r.median_delay_ms)
    assert len(got) == len(exp)

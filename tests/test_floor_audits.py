"""Floor analytics, approximate summaries and feed audits against direct pandas versions."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pandas as pd
import pytest

from quoteflow.plans import analytics, audits, floor
from quoteflow.plans.common import coin_accepted, coin_decoded, floor_accepted, floor_decoded
from quoteflow.sources.tables import read_table
from tests.brute import POS, lower_median, usable
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def base(odd_dir):
    return odd_dir


@pytest.fixture(scope="module")
def coin(spark, base):
    return coin_accepted(spark, base, keep=(*POS, "kafka_time", "msg_key", "value")).toPandas()


@pytest.fixture(scope="module")
def fl(spark, base):
    return floor_accepted(spark, base).toPandas()


def _nn(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def test_latest_snapshot(spark, base, fl):
    f = fl[fl.nft_slug.notna()]
    rows = []
    for slug, g in f.groupby("nft_slug"):
        r = g.sort_values(["ts", *POS]).iloc[-1]
        rows.append((slug, r.ts, r.data_collection_time, r.nft_name, r.nft_nativepaymentasset, r.nft_floorprice,
                     r.nft_onedayvolume, len(g)))
    exp = pd.DataFrame(rows, columns=["nft_slug", "ts", "data_collection_time", "nft_name", "nft_nativepaymentasset",
                                      "nft_floorprice", "nft_onedayvolume", "snapshots"])
    assert_same_rows(floor.floor_latest_snapshot(spark, base), exp)


def test_top_collections(spark, base, fl):
    f = fl[fl.nft_slug.notna()].copy()
    f["day"] = pd.to_datetime(f.ts // 86_400_000 * 86_400_000, unit="ms").dt.date
    last = f.sort_values(["ts", *POS]).groupby(["day", "nft_slug"]).tail(1)
    last = last[last.nft_onedayvolume.notna() & ~np.isnan(last.nft_onedayvolume.astype(float))]
    rows = []
    for day, g in last.groupby("day"):
        g = g.sort_values(["nft_onedayvolume", "nft_slug"], ascending=[False, True]).head(10)
        for rank, r in enumerate(g.itertuples(), 1):
            rows.append((day, rank, r.nft_slug, r.nft_name, r.nft_onedayvolume, r.nft_floorprice))
    exp = pd.DataFrame(rows, columns=["day", "rank", "nft_slug", "nft_name", "nft_onedayvolume", "nft_floorprice"])
    assert_same_rows(floor.floor_top_collections(spark, base), exp)


def test_new_collections_and_dedup(spark, base, fl):
    f = fl[fl.nft_slug.notna()]
    first = f.sort_values(["ts", *POS]).groupby("nft_slug").head(1)
    exp = pd.DataFrame({"nft_slug": first.nft_slug, "first_ts": first.ts,
                        "first_day": pd.to_datetime(first.ts // 86_400_000 * 86_400_000, unit="ms").dt.date,
                        "nft_name": first.nft_name})
    assert_same_rows(floor.floor_new_collections(spark, base), exp)
    got = floor.floor_snapshot_dedup(spark, base).toPandas()
    assert len(got) == len(f.drop_duplicates(["nft_slug", "ts"]))
    assert got.copies.sum() == len(f)


def test_measure_rules(spark, base, fl):
    def ok(v):
        return v is not None and not (isinstance(v, float) and math.isnan(v))
    rows = []
    vols = ["nft_onedayvolume", "nft_sevendayvolume", "nft_thirtydayvolume", "nft_totalvolume"]
    for r in fl.itertuples():
        v = {c: _nn(getattr(r, c)) for c in fl.columns}
        if any(ok(v[a]) and ok(v[b]) and v[a] > v[b] for a, b in zip(vols, vols[1:])):
            rows.append((r.kafka_partition, r.kafka_offset, r.nft_slug, r.ts, "volume_order"))
        if ok(v["nft_numowners"]) and ok(v["nft_totalsupply"]) and v["nft_numowners"] > v["nft_totalsupply"]:
            rows.append((r.kafka_partition, r.kafka_offset, r.nft_slug, r.ts, "owners_over_supply"))
        if any(ok(v[c]) and v[c] < 0 for c in ["nft_floorprice", "nft_numowners", "nft_totalsupply", *vols]):
            rows.append((r.kafka_partition, r.kafka_offset, r.nft_slug, r.ts, "negative"))
        if any(ok(v[c]) and math.isfinite(v[c]) and v[c] != math.floor(v[c]) for c in ["nft_numowners", "nft_totalsupply"]):
            rows.append((r.kafka_partition, r.kafka_offset, r.nft_slug, r.ts, "fractional_count"))
    exp = pd.DataFrame(rows, columns=[*POS, "nft_slug", "ts", "rule"])
    assert_same_rows(floor.floor_measure_consistency(spark, base), exp)


def test_address_conflicts(spark, base, fl):
    f = fl[fl.nft_slug.notna() & fl.nft_hash_addr.notna()].copy()
    f["addr"] = f.nft_hash_addr.str.lower()
    rows = []
    for a, g in f.groupby("addr"):
        if g.nft_slug.nunique() >= 2:
            rows.append(("addr", a, sorted(g.nft_slug.unique()), len(g)))
    for s, g in f.groupby("nft_slug"):
        if g.addr.nunique() >= 2:
            rows.append(("slug", s, sorted(g.addr.unique()), len(g)))
    exp = pd.DataFrame(rows, columns=["kind", "value", "others", "rows"])
    assert_same_rows(floor.floor_hash_addr_conflicts(spark, base), exp)


def test_reconciliation_law(spark, base):
    got = audits.ingest_reconciliation(spark, base).toPandas()
    parts = ["accepted", "malformed_json", "bad_number", "missing_time", "bad_time"]
    assert (got.records == got[parts].sum(axis=1)).all()
    for feed, t in (("coin", "coin_msgs"), ("floor", "floor_msgs")):
        assert got[got.feed == feed].records.sum() == read_table(spark, base, t).count()
    coin_acc = coin_decoded(spark, base).where("reject_reason is null").count()
    assert got[got.feed == "coin"].accepted.sum() == coin_acc
    assert got[got.feed == "floor"].accepted.sum() == floor_decoded(spark, base).where("reject_reason is null").count()


def test_zero_price_audit(spark, base, coin):
    from tests.reference_decoder import _num_state, parse_object
    rows = {}
    for r in coin.itertuples():
        m = parse_object(r.value)
        key = (r.token_symbol, r.date)
        acc = rows.setdefault(key, [0, 0, 0, 0, 0])
        acc[0] += 1
        for i, f in ((1, "coin2usd"), (3, "coin2rmb")):
            st, val = _num_state(m[f]) if f in m else ("absent", None)
            if st in ("absent", "null"):
                acc[i] += 1
            elif val == 0:
                acc[i + 1] += 1
    exp = pd.DataFrame([(k[0], k[1], *v) for k, v in rows.items()],
                       columns=["token_symbol", "date", "rows", "defaulted_usd", "zero_usd", "defaulted_rmb", "zero_rmb"])
    assert_same_rows(audits.zero_price_audit(spark, base), exp)


def test_symbol_key_and_time_audits(spark, base, coin):
    exp = coin[coin.msg_key.notna() & (coin.token_symbol.isna() | (coin.msg_key != coin.token_symbol))]
    assert len(exp)
    assert_same_rows(audits.kafka_key_mismatch(spark, base), exp[[*POS, "msg_key", "token_symbol"]])
    anomalies = audits.time_text_anomalies(spark, base).toPandas()
    regular = coin.web_time.str.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
    utc = pd.to_datetime(coin.ts, unit="ms")
    text_ok = regular & (utc.dt.strftime("%Y-%m-%d %H:%M:%S") == coin.web_time)
    date_ok = utc.dt.strftime("%Y-%m-%d") == coin.date
    assert len(anomalies) == int((~(text_ok & date_ok)).sum())
    assert (anomalies.kind == "date_mismatch").sum() == int((~date_ok).sum())


def test_partition_skew(spark, base):
    recs = read_table(spark, base, "coin_msgs").toPandas()
    got = audits.partition_skew_report(spark, base).toPandas().set_index("kafka_partition")
    for p, g in recs.groupby("kafka_partition"):
        r = got.loc[p]
        counts = g.msg_key.dropna().value_counts()
        top = sorted(counts[counts == counts.max()].index)[0]
        assert (r.records, r.null_key_records, r.distinct_keys, r.top_key, r.top_key_records) == (
            len(g), g.msg_key.isna().sum(), counts.size, top, counts.max())


def test_approx_quantiles_within_rank_error(spark, base, coin):
    u = usable(coin).copy()
    u["day"] = pd.to_datetime(u.ts // 86_400_000 * 86_400_000, unit="ms").dt.date
    got = analytics.coin_price_quartiles_approx(spark, base).toPandas()
    groups = {k: sorted(g.coin2usd) for k, g in u.groupby(["token_symbol", "day"])}
    for r in got.itertuples():
        vals = groups[(r.token_symbol, r.day)]
        assert r.quotes == len(vals)
        for q, v in ((25, r.q25), (50, r.q50), (75, r.q75)):
            target = math.ceil(q / 100 * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1e-9


def test_distinct_and_heavy_hitters(spark, base, coin):
    got = analytics.distinct_quotes_approx(spark, base).toPandas()
    c = coin.copy()
    c["day"] = pd.to_datetime(c.ts // 86_400_000 * 86_400_000, unit="ms").dt.date
    for r in got.itertuples():
        g = c[c.day == r.day]
        t = g[g.token_symbol.notna()]
        assert r.rows == len(g)
        assert abs(r.tokens - t.token_symbol.nunique()) <= 0.05 * t.token_symbol.nunique()
        exact_q = len(t.drop_duplicates(["token_symbol", "web_time"]))
        assert abs(r.quotes - exact_q) <= 0.05 * exact_q
    hh = analytics.token_heavy_hitters_approx(spark, base).toPandas().set_index("token_symbol")
    t = coin[coin.token_symbol.notna()].token_symbol.value_counts()
    n = t.sum()
    assert set(t[t >= 0.01 * n].index) <= set(hh.index)
    for tok, r in hh.iterrows():
        assert t[tok] >= 0.009 * n and abs(r.approx_count - t[tok]) <= 0.001 * n


def test_coverage_spread_volatility(spark, base, coin):
    hours = coin.assign(hour=pd.to_datetime(coin.ts // 3_600_000 * 3_600_000, unit="ms")).groupby("hour")
    exp = hours.agg(rows=("ts", "size"), tokens=("token_symbol", "nunique"), sources=("data_source", "nunique")).reset_index()
    assert_same_rows(analytics.hourly_token_coverage(spark, base), exp)
    vol = analytics.coin_volatility_daily(spark, base).toPandas()
    assert (vol.returns >= 2).all() and (vol.volatility >= 0).all()
    u = usable(coin)
    u = u.assign(minute=pd.to_datetime(u.ts // 60_000 * 60_000, unit="ms"))
    means = u.groupby(["token_symbol", "minute", "data_source"]).coin2usd.mean().reset_index()
    exp = means.groupby(["token_symbol", "minute"]).coin2usd.agg(sources="size", low="min", high="max").reset_index()
    exp = exp[exp.sources >= 2].assign(spread=lambda x: (x.high - x.low) / x.low)
    assert len(exp)
    assert_same_rows(analytics.cross_source_spread(spark, base), exp)


def test_arrival_delays(spark, base, coin):
    delay = (coin.kafka_time - pd.Timestamp(0)) // pd.Timedelta(milliseconds=1) - coin.ts
    groups = {k: sorted(g) for k, g in delay.groupby([coin.data_source.fillna("<null>"), coin.kafka_time.dt.date])}
    got = analytics.arrival_delay_quantiles(spark, base).toPandas()
    assert len(got) == len(groups)
    for r in got.itertuples():
        delays = groups["<null>" if pd.isna(r.data_source) else r.data_source, r.day]
        assert r.rows == len(delays)
        for share, value in ((50, r.p50), (95, r.p95), (99, r.p99)):
            target = math.ceil(share * len(delays) / 100)
            assert min(abs(i - target) for i, d in enumerate(delays, 1) if d == value) <= 0.01 * len(delays)


def test_schema_drift(spark, base, coin):
    got = audits.schema_drift_keys(spark, base).toPandas()
    known = {"get_time", "web_time", "get_time_day", "data_source", "token_symbol", "coin2rmb", "coin2usd"}
    c = got[got.feed == "coin"]
    assert not set(c.key_name) & known
    assert c[c.key_name == "Coin2USD"].case_variant.all()
    assert not c[c.key_name == "get_time_hour"].case_variant.any()
    assert c[c.key_name == "get_time_hour"].messages.sum() >= len(coin) * 0.9
    assert unicodedata.normalize("NFKC", "Ａ") == "A" and lower_median([3, 1, 2, 4]) == 2

"""Brute-force pandas versions of the jobs, computed from collected rows.

Each function follows the job's rules row by row with plain pandas/Python,
with no Spark, so tests can compare the distributed plans against them.
"""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pandas as pd

POS = ["kafka_partition", "kafka_offset"]
DAY_MS = 86_400_000


def usable(acc: pd.DataFrame) -> pd.DataFrame:
    u = acc[acc.token_symbol.notna() & acc.coin2usd.notna()]
    u = u[np.isfinite(u.coin2usd.astype(float)) & (u.coin2usd > 0)]
    return u.drop_duplicates(POS)


def minute_of(ts):
    return pd.to_datetime(ts - ts % 60000, unit="ms")


def ohlc(acc):
    u = usable(acc).copy()
    u["minute"] = minute_of(u.ts)
    out = []
    for (tok, m), g in u.groupby(["token_symbol", "minute"]):
        g = g.sort_values(["ts", *POS])
        out.append((tok, m, g.coin2usd.iloc[0], g.coin2usd.max(), g.coin2usd.min(), g.coin2usd.iloc[-1], len(g)))
    return pd.DataFrame(out, columns=["token_symbol", "minute", "open", "high", "low", "close", "ticks"])


def latest_price(acc):
    u = usable(acc)
    out = []
    for tok, g in u.groupby("token_symbol"):
        r = g.sort_values(["ts", *POS]).iloc[-1]
        out.append((tok, r.ts, r.web_time, r.data_source, r.coin2usd, len(g)))
    return pd.DataFrame(out, columns=["token_symbol", "ts", "web_time", "data_source", "coin2usd", "quotes"])


def ffill(bars):
    out = []
    for tok, g in bars.groupby("token_symbol"):
        closes = dict(zip(g.minute, g.close))
        m, last, price = g.minute.min(), g.minute.max(), None
        while m <= last:
            if m in closes:
                price = closes[m]
            out.append((tok, m, price, m not in closes))
            m += pd.Timedelta(minutes=1)
    return pd.DataFrame(out, columns=["token_symbol", "minute", "price", "filled"])


def ewma(acc, alpha=0.1):
    u = usable(acc).sort_values(["token_symbol", "ts", *POS])
    out = []
    for tok, g in u.groupby("token_symbol", sort=False):
        s = None
        for r in g.itertuples():
            s = r.coin2usd if s is None else alpha * r.coin2usd + (1 - alpha) * s
            out.append((tok, r.kafka_partition, r.kafka_offset, r.ts, r.coin2usd, s))
    return pd.DataFrame(out, columns=["token_symbol", *POS, "ts", "coin2usd", "ewma"])


def jumps(acc):
    u = usable(acc).sort_values(["token_symbol", "ts", *POS])
    out = []
    for tok, g in u.groupby("token_symbol", sort=False):
        prev = None
        for r in g.itertuples():
            if prev is not None and (r.coin2usd > 1.5 * prev.coin2usd or r.coin2usd < prev.coin2usd / 1.5):
                out.append((tok, r.kafka_partition, r.kafka_offset, r.ts, prev.ts, prev.coin2usd, r.coin2usd,
                            r.coin2usd / prev.coin2usd))
            prev = r
    return pd.DataFrame(out, columns=["token_symbol", *POS, "ts", "prev_ts", "prev_usd", "coin2usd", "ratio"])


def gaps(acc):
    out = []
    for tok, g in acc[acc.token_symbol.notna()].groupby("token_symbol"):
        t = sorted(set(g.ts))
        for a, b in zip(t, t[1:]):
            if b - a > 900_000:
                out.append((tok, a, b, b - a))
    return pd.DataFrame(out, columns=["token_symbol", "gap_start", "gap_end", "gap_ms"])


def lower_median(vals):
    v = sorted(vals)
    return v[math.ceil(len(v) / 2) - 1]


def implied_fx(acc):
    a = acc.drop_duplicates(POS)
    def ok(c):
        return a[c].notna() & np.isfinite(a[c].astype(float)) & (a[c] > 0)
    a = a[ok("coin2rmb") & ok("coin2usd")].copy()
    a["ratio"] = a.coin2rmb / a.coin2usd
    a["day"] = pd.to_datetime(a.ts // DAY_MS * DAY_MS, unit="ms").dt.date
    out = []
    for (src, day), g in a.groupby(["data_source", "day"], dropna=False):
        src = None if isinstance(src, float) and math.isnan(src) else src
        out.append((src, day, len(g), lower_median(g.ratio), g.ratio.min(), g.ratio.max()))
    return pd.DataFrame(out, columns=["data_source", "day", "rows", "median_ratio", "min_ratio", "max_ratio"])


def late_rows(acc):
    a = acc.drop_duplicates(POS).sort_values(POS)
    out = []
    for p, g in a.groupby("kafka_partition"):
        newest, lags = None, []
        for ts in g.ts:
            lags.append(0 if newest is None else max(newest - ts, 0))
            newest = ts if newest is None else max(newest, ts)
        lags = np.array(lags)
        out.append((p, len(g), int((lags > 60_000).sum()), int(lags.max()), float((lags > 60_000).sum() / len(g))))
    return pd.DataFrame(out, columns=["kafka_partition", "rows", "late_rows", "max_lag_ms", "late_share"])


def symbol_variants(acc):
    s = acc[acc.token_symbol.notna()]
    counts = s.token_symbol.value_counts()
    groups = {}
    for sym, n in counts.items():
        c = unicodedata.normalize("NFKC", sym).strip().upper()
        if len(c) <= 32:
            groups.setdefault(c, []).append((sym, n))
    out = [(c, sorted(x for x, _ in v), sum(n for _, n in v)) for c, v in groups.items() if len(v) >= 2]
    return pd.DataFrame(out, columns=["canonical", "variants", "rows"])


def history(acc):
    a = acc[acc.nft_slug.notna()].sort_values(["nft_slug", "ts", *POS])
    attrs = ["nft_name", "nft_nativepaymentasset", "nft_hash_addr"]
    out = []
    for slug, g in a.groupby("nft_slug", sort=False):
        versions, prev = [], None
        for r in g.itertuples():
            cur = tuple(getattr(r, c) for c in attrs)
            cur = tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in cur)
            if prev is None or cur != prev:
                versions.append([slug, len(versions) + 1, *cur, r.ts, None])
            prev = cur
        for v, nxt in zip(versions, versions[1:]):
            v[-1] = nxt[-2]
        out += versions
    return pd.DataFrame(out, columns=["nft_slug", "version", *attrs, "valid_from", "valid_to"])


def asof_usd(floor_acc, coin_acc):
    q = usable(coin_acc)
    by_tok = {t: g.sort_values("ts") for t, g in q.groupby("token_symbol")}
    f = floor_acc[floor_acc.nft_floorprice.notna() & floor_acc.nft_nativepaymentasset.notna()]
    out = []
    for r in f.itertuples():
        g = by_tok.get(r.nft_nativepaymentasset)
        usd = qts = None
        if g is not None:
            c = g[g.ts <= r.ts]
            if len(c):
                best = c[c.ts == c.ts.max()].coin2usd.max()
                usd, qts = best, c.ts.max()
        out.append((r.kafka_partition, r.kafka_offset, r.nft_slug, r.ts, r.nft_floorprice, r.nft_nativepaymentasset,
                    usd, qts, None if usd is None else r.nft_floorprice * usd))
    return pd.DataFrame(out, columns=[*POS, "nft_slug", "ts", "nft_floorprice", "nft_nativepaymentasset",
                                      "asset_usd", "quote_ts", "floor_usd"])


def commit_gaps(log):
    out = []
    r = log[["job", "kafka_partition", "start_offset", "end_offset"]].drop_duplicates()
    for (job, p), g in r.groupby(["job", "kafka_partition"]):
        covered = set()
        for s, e in zip(g.start_offset, g.end_offset):
            covered.update(range(s, e))
        lo, hi = g.start_offset.min(), g.end_offset.max()
        start = None
        for o in range(lo, hi + 1):
            inside = o in covered and o < hi
            if not inside and o < hi and start is None:
                start = o
            if (inside or o == hi) and start is not None:
                out.append((job, p, start, o, o - start))
                start = None
    return pd.DataFrame(out, columns=["job", "kafka_partition", "gap_start", "gap_end", "gap_size"])

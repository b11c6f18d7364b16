"""Models on invented ticks with planted structure."""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from quoteflow.operators.models import return_clusters, sparse_vectors, tick_anomalies

BASE_TS = 1_771_200_000_000  # an arbitrary start, in epoch milliseconds


def _ticks(spark, planted_every=97, seed=3):
    """Made-up quotes: four tokens random-walking once a minute, with a spike
    planted in the second half every ``planted_every`` quotes."""
    rnd = random.Random(seed)
    rows, spikes = [], set()
    for t, tok in enumerate(["AAA", "BBB", "CCC", "DDD"]):
        price = 10.0 * (t + 1)
        for i in range(2000):
            price *= math.exp(rnd.gauss(0, 0.001))
            p = price
            if i > 1000 and i % planted_every == 0:
                p = price * 1.2
                spikes.add((t, i))
            rows.append((tok, t, i, BASE_TS + i * 60_000, p))
    df = spark.createDataFrame(rows, "token_symbol string, kafka_partition int, kafka_offset long, ts long, coin2usd double")
    return df, spikes


def test_anomaly_model_finds_planted_spikes(spark):
    df, spikes = _ticks(spark)
    scored = tick_anomalies(df, train_fraction=0.5, threshold=8.0).where(~F.col("in_training")).toPandas()
    hits = scored[scored.is_anomaly.fillna(False).astype(bool)]
    flagged = set(zip(hits.kafka_partition, hits.kafka_offset))  
    # A spike flags its own quote and the return back down on the next one.
    expected = spikes | {(t, i + 1) for t, i in spikes}
    recall = len(flagged & spikes) / len(spikes)
    precision = len(flagged & expected) / max(len(flagged), 1)
    assert recall >= 0.95 and precision >= 0.95


def test_clusters_recover_co_moving_groups(spark):
    rnd = random.Random(5)
    rows = []
    drivers = {"g1": [rnd.gauss(0, 0.01) for _ in range(600)], "g2": [rnd.gauss(0, 0.01) for _ in range(600)]}
    members = {"A1": "g1", "A2": "g1", "A3": "g1", "B1": "g2", "B2": "g2", "B3": "g2"}
    for tok, g in members.items():
        price = 100.0
        for m in range(600):
            price *= math.exp(drivers[g][m] + rnd.gauss(0, 0.002))
            rows.append((tok, pd.Timestamp(BASE_TS + m * 60_000, unit="ms").to_pydatetime(), price))
    start = pd.Timestamp(BASE_TS, unit="ms").to_pydatetime()
    rows += [("few", start, 1.0), ("flat", start, 2.0), *[("flat", start + pd.Timedelta(minutes=m), 2.0) for m in range(1, 30)]]
    bars = spark.createDataFrame(rows, "token_symbol string, minute timestamp, close double")
    got = return_clusters(bars, k=2).toPandas().set_index("token_symbol").cluster
    assert len(got) == 8 and got[["few", "flat"]].isna().all()
    assert got["A1"] == got["A2"] == got["A3"]
    assert got["B1"] == got["B2"] == got["B3"]
    assert got["A1"] != got["B1"]


def test_vectors_are_built_without_python(spark, capsys):
    entries = spark.createDataFrame([("A", 5, 0.5), ("A", 1, -1.0), ("B", 0, 2.0), (None, 3, 1.5)], "token string, idx int, z double")
    vectors = sparse_vectors(entries, "token", 7)
    got = {r["token"]: (len(r["features"]), r["features"].indices.tolist(), r["features"].values.tolist()) for r in vectors.collect()}
    assert got == {"A": (7, [1, 5], [-1.0, 0.5]), "B": (7, [0], [2.0]), None: (7, [3], [1.5])}
    vectors.explain()
    assert "Python" not in capsys.readouterr().out

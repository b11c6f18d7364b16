"""Catching up after a stop, and recovery of quarantined messages; invented rows where no table is read."""

import json

import pytest
from pyspark.sql import functions as F
from quoteflow.operators.offsets import any_of, cut_backlog, resume_predicate
from quoteflow.operators.quotes import POSITION
from quoteflow.plans import  redrive


@pytest.mark.parametrize("most", [1, 7, 40, 10_000])
def test_batches_are_bounded_and_cover_the_backlog(spark, most):
    offsets = {0: [*range(5, 60), *range(900, 930)], 1: [3] * 9 + [4, 4, 5], 2: [10**12]}
    rows = [(p, o) for p, many in offsets.items() for o in many]
    batches = cut_backlog(spark.createDataFrame(rows, "kafka_partition int, kafka_offset long"), {0: 2}, most)
    held = [[(p, o) for p, o in rows for r in ranges if r.partition == p and r.start <= o < r.end] for ranges in batches]
    assert sorted(sum(held, [])) == sorted(rows)
    assert all(len(batch) <= most or len(set(batch)) == 1 for batch in held)
    for p, many in offsets.items():
        ranges = [r for batch in batches for r in batch if r.partition == p]
        assert (ranges[0].start, ranges[-1].end) == (2 if p == 0 else min(many), max(many) + 1)
        assert all(a.end == b.start for a, b in zip(ranges, ranges[1:]))
    assert cut_backlog(spark.createDataFrame([], "kafka_partition int, kafka_offset long"), {}, most) == []


def test_thousands_of_partitions_resume(spark):
    points = {p: p * 10 for p in range(2000)}
    records = spark.range(3000).select(F.col("id").cast("int").alias("kafka_partition"), (F.col("id") * 10 - F.col("id") % 2).alias("kafka_offset"))
    assert records.where(resume_predicate(points)).count() == 1000 + 1000
    assert records.where(any_of([])).count() == 0


def test_only_other_forms_of_a_time_are_recovered(spark, tmp_path):
    forms = {"2026-03-01T10:00:03": "2026-03-01 10:00:03", " 2026-3-1T1:0:3.5Z": " 2026-3-1 1:0:3.5Z", 1772359203999: "2026-03-01 10:00:03",
             "1772359203999": None, 177235920399: None, "2026-03-01": None, "2026-03-01t10:00:03": None, "2026-03-01T 10:00:03": None, "n/a": None, 1772359203999.5: None, True: None}
    schema = "kafka_partition int, kafka_offset long, kafka_time timestamp, msg_key string, value string"
    for table, key in (("coin_msgs", "web_time"), ("floor_msgs", "data_collection_time")):
        rows = [(0, i, None, None, json.dumps({"token_symbol": "AAA", "nft_slug": "x", key: t})) for i, t in enumerate(forms)]
        # The same fault beside another one stays in quarantine, and a record may be there twice.
        rows += [(1, 0, None, None, json.dumps({"coin2usd": "abc", "nft_floorprice": "abc", key: next(iter(forms))})), rows[0], (2, 0, None, None, None)]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{table}.parquet")
    got = redrive.redrive(spark, str(tmp_path), f"{tmp_path}/work")
    expected = {(feed, 0, i, text, text.split(" ")[0]) for feed in ("coin", "floor") for i, text in enumerate(forms.values()) if text}
    rows = [tuple(r) for r in got.select("feed", *POSITION, "time_text", "date").collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert {r["ts"] for r in got.where("kafka_offset <> 1").collect()} == {1772359203000}
    assert redrive.redrive(spark, str(tmp_path), f"{tmp_path}/work").count() == 0
    target = spark.read.parquet(f"{tmp_path}/work/coin_price/blocks/*")
    assert target.where("coin2usd = 0.0 and token_symbol = 'AAA'").count() == 3

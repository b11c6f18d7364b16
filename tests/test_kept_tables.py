"""Tables kept by merge: batches in any order, repeats, restarts; all records are made up for the tests."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quoteflow.operators.current import CollectionHistory, ValueBoard
from quoteflow.operators.floor import collection_history
from quoteflow.operators.quotes import POSITION
from quoteflow.plans import analytics, floor, streams
from quoteflow.plans.common import coin_usable, floor_accepted
from quoteflow.sinks.keyed import KeyedTable, position_table
from tests.frames import assert_same_rows

ROWS = "k string, v long"


def test_a_merge_reads_and_writes_only_its_blocks(spark, tmp_path):
    table = position_table(spark, f"{tmp_path}/t", block_size=10)
    rows = lambda low, high, v: spark.range(low, high).select(F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"), F.lit(v).alias("v"))
    table.merge(rows(0, 100, "old"))
    before = set(table.current().inputFiles())
    seen = []
    table.merge(rows(42, 44, "new"), lambda old, new: seen.extend(old.inputFiles()) or old.join(new, list(POSITION), "left_anti").unionByName(new))
    assert len(seen) == 1 and set(seen) == before - set(table.current().inputFiles())
    assert {r["kafka_offset"] for r in table.current().where("v = 'new'").collect()} == {42, 43} and table.current().count() == 100


def test_a_merge_that_dies_changes_nothing(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["k"])
    table.merge(spark.createDataFrame([("a", 1), (None, 2)], ROWS))
    with pytest.raises(Exception, match="broken"):
        table.merge(spark.createDataFrame([("a", 5)], ROWS), lambda old, new: new.where(F.raise_error(F.lit("broken")).isNull()))
    again = KeyedTable(spark, f"{tmp_path}/t", ["k"])
    assert sorted(map(tuple, again.current().collect()), key=str) == [("a", 1), (None, 2)]
    again.merge(spark.createDataFrame([("a", 3), (None, 4), ("b", 5)], ROWS))
    assert sorted(map(tuple, table.current().collect()), key=str) == [("a", 3), ("b", 5), (None, 4)]


def test_repeated_and_empty_batches(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["k"])
    assert table.current() is None and table.rows(ROWS).collect() == []
    add = lambda old, new: old.unionByName(new).groupBy("k").agg(F.sum("v").alias("v"))
    for batch_id in (0, 1, 1, 0, 2):
        table.merge(spark.createDataFrame([("a", 1)] if batch_id < 2 else [], ROWS), add, batch_id)
    assert table.current().first()["v"] == 2
    assert [tuple(r) for r in table.add(spark.createDataFrame([("a", 9), ("b", 7)], ROWS)).collect()] == [("b", 7)]
    assert table.add(spark.createDataFrame([("a", 9), ("b", 7)], ROWS)).count() == 0


def test_old_folders_of_one_run_go(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["k"], blocks=1)
    for v in range(5):
        table.merge(spark.createDataFrame([("a", v)], ROWS))
    assert len(list(Path(tmp_path).glob("t/blocks/*/_block=*"))) == 2


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_current_tables_do_not_depend_on_the_order_of_batches(spark, sf001, tmp_path, order):
    part = F.pmod(F.xxhash64(*POSITION), F.lit(3))   # copies of a record stay together
    quotes, snapshots = coin_usable(spark, sf001).persist(), floor_accepted(spark, sf001).persist()
    prices, latest = KeyedTable(spark, f"{tmp_path}/p", ["token_symbol"]), KeyedTable(spark, f"{tmp_path}/s", ["nft_slug"])
    history = CollectionHistory(spark, f"{tmp_path}/h")
    for i in order:
        analytics.merge_latest_prices(prices, quotes.where(part == i), order.index(i))
        floor.merge_latest_snapshots(latest, snapshots.where(part == i), order.index(i))
        history.merge(snapshots.where(part == i))
    history.merge(snapshots.where(part == 1))
    for got, expected in ((prices.current(), analytics.coin_latest_price(spark, sf001)), (latest.current(), floor.floor_latest_snapshot(spark, sf001)),
                          (history.current(), collection_history(snapshots))):
        assert_same_rows(got.toPandas(), expected.toPandas())


def expected_board(spark, base):
    newest = {}
    for r in floor_accepted(spark, base).where("nft_slug is not null").collect():
        key = (r["ts"], r["kafka_partition"], r["kafka_offset"])
        newest[r["nft_slug"]] = max(newest.get(r["nft_slug"], ((-1,), None)), (key, r), key=lambda x: x[0])
    prices = {r["token_symbol"]: r for r in analytics.coin_latest_price(spark, base).collect()}
    for slug, (_, r) in newest.items():
        price = prices.get(r["nft_nativepaymentasset"])
        usd = r["nft_floorprice"] * price["coin2usd"] if price and r["nft_floorprice"] is not None else None
        value = usd * r["nft_totalsupply"] if usd is not None and r["nft_totalsupply"] is not None else None
        yield slug, r["ts"], r["nft_floorprice"], r["nft_nativepaymentasset"], r["nft_totalsupply"], price and price["ts"], price and price["coin2usd"], usd, value


def test_value_board_equals_a_plain_computation(spark, sf001):
    import pandas as pd
    got = streams.nft_value_board(spark, sf001)
    assert_same_rows(got.toPandas(), pd.DataFrame(list(expected_board(spark, sf001)), columns=got.columns).astype(object))


def test_value_board_over_restarts_and_late_records(spark, tmp_path):
    schema = "kafka_partition int, kafka_offset long, kafka_time timestamp, msg_key string, value string"
    offsets = iter(range(1000))

    def land(table, *messages):
        rows = [(0, next(offsets), dt.datetime(2026, 3, 1), None, json.dumps(m)) for m in messages]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")

    def coin(token, minute, usd):
        return {"web_time": f"2026-03-01 10:{minute:02}:00", "token_symbol": token, "coin2usd": usd}

    def snapshot(slug, minute, price, asset):
        return {"data_collection_time": f"2026-03-01 10:{minute:02}:00", "nft_slug": slug, "nft_floorprice": price, "nft_nativepaymentasset": asset, "nft_totalsupply": 10}

    def board():
        return {r["nft_slug"]: (r["nft_floorprice"], r["asset_usd"], r["value_usd"]) for r in streams.run_value_board(spark, str(tmp_path), f"{tmp_path}/work").collect()}

    land("coin_msgs", coin("AAA", 5, 2.0))
    land("floor_msgs", snapshot("x", 5, 1.0, "AAA"), snapshot("y", 5, 3.0, "BBB"), snapshot("z", 5, None, None))
    assert board() == {"x": (1.0, 2.0, 20.0), "y": (3.0, None, None), "z": (None, None, None)}
    land("coin_msgs", coin("BBB", 6, 1.5), coin("AAA", 4, 99.0), coin("AAA", 7, 4.0))   # prices alone, one of them late
    assert board() == {"x": (1.0, 4.0, 40.0), "y": (3.0, 1.5, 45.0), "z": (None, None, None)}
    land("floor_msgs", snapshot("x", 4, 9.0, "BBB"), snapshot("y", 8, 5.0, "AAA"))   # a late snapshot, and a new asset
    assert board() == {"x": (1.0, 4.0, 40.0), "y": (5.0, 4.0, 200.0), "z": (None, None, None)}
    land("coin_msgs", coin("BBB", 9, 7.0), coin("AAA", 9, 1.0))
    assert board() == board() == {"x": (1.0, 1.0, 10.0), "y": (5.0, 1.0, 50.0), "z": (None, None, None)}


def test_merge_by_block_shuffles_once(spark, tmp_path, capsys):
    schema = "kafka_partition int, kafka_offset long, price double"
    old = spark.createDataFrame([(0, 1, 1.0), (0, 2, 2.0), (1, 1, 3.0)], schema)
    new = spark.createDataFrame([(0, 2, 9.0), (0, 2, 9.0), (0, 5, 4.0)], schema)
    table = position_table(spark, str(tmp_path / "table"), block_size=4)
    table._replace_by_block(old, new).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    table.merge(old)
    table.merge(new)
    table.merge(new)
    assert sorted(r[:3] for r in table.current().select("kafka_partition", "kafka_offset", "price").collect()) == [(0, 1, 1.0), (0, 2, 9.0), (0, 5, 4.0), (1, 1, 3.0)]

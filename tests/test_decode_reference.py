"""Spark's decode agrees with the brute-force reference on whole landed tables."""

from __future__ import annotations

import pytest

from quoteflow.feeds import COIN, FLOOR
from quoteflow.operators.ingest import decode_feed
from quoteflow.sources.tables import read_table
from tests.reference_decoder import decode, same_float


def _compare(spark, base, table, spec):
    raw = read_table(spark, base, table)
    got = decode_feed(raw, spec).select("kafka_partition", "kafka_offset", "value", *spec.columns, "reject_reason")
    mismatches = []
    for r in got.collect():
        reason, row = decode(r["value"], spec.fields, spec.numeric, spec.time_field, spec.default_nulls)
        if reason != r["reject_reason"]:
            mismatches.append((r["value"], reason, r["reject_reason"]))
            continue
        if row is None:
            continue
        for c in spec.columns:
            a, b = row[c], r[c]
            ok = same_float(a, b) if c in spec.numeric else (a == b or a == "<json>")
            if not ok:
                mismatches.append((r["value"], c, a, b))
    return mismatches


@pytest.mark.parametrize("table,spec", [("coin_msgs", COIN), ("floor_msgs", FLOOR)])
def test_decode_matches_reference_sf001(spark, sf01, table, spec):
    bad = _compare(spark, sf01, table, spec)
    assert not bad, bad[:10]


@pytest.mark.parametrize("table,spec", [("coin_msgs", COIN), ("floor_msgs", FLOOR)])
def test_decode_matches_reference_odd(spark, odd_dir, table, spec):
    bad = _compare(spark, odd_dir, table, spec)
    assert not bad, bad[:10]

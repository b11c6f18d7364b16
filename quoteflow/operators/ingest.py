"""Turn raw feed messages into typed rows, and set bad messages aside.

``decode_feed`` adds the feed's typed columns and a ``reject_reason`` column
to any DataFrame with a message column, batch or streaming, without dropping
a row. ``accepted_rows`` and ``rejected_rows`` split it. The reasons, first
match wins, are tested in the order a record binder would fail:

1. ``malformed_json``: null, blank, or not exactly one JSON object;
2. ``bad_number``: a numeric key holds text that is not a number;
3. ``missing_time``: the time key is absent or JSON null;
4. ``bad_time``: the time key does not start with ``Y-M-D h:m:s``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.feeds import FeedSpec
from quoteflow.functions import (
    decode_object,
    json_object_ok,
    leading_date,
    number_is_bad,
    time_parts,
    to_double,
    to_zone_millis,
    wall_clock_millis_from_parts,
)

PARSED = "_msg"
PARTS = "_time_parts"


def reject_reason(value: Column, parsed: Column, spec: FeedSpec, ts: Column) -> Column:
    """The first reason that applies, or null for an accepted message."""
    bad_number = F.lit(False)
    for name in spec.numeric:
        bad_number = bad_number | number_is_bad(parsed.getField(name))
    return (
        F.when(~json_object_ok(value, parsed), F.lit("malformed_json"))
        .when(bad_number, F.lit("bad_number"))
        .when(parsed.getField(spec.time_field).isNull(), F.lit("missing_time"))
        .when(ts.isNull(), F.lit("bad_time"))
    )


def decode_feed(
    df: DataFrame,
    spec: FeedSpec,
    zone: str = "UTC",
    value_col: str = "value",
    default_nulls: bool | None = None,
    keep_message: bool = False,
) -> DataFrame:
    """Add ``spec.columns`` and ``reject_reason`` to every row of ``df``.

    The message is parsed once, and the quote-time regex runs once: each
    costly value is produced by a generator (``inline`` of a one-element
    array), which the optimizer never copies into later filters or
    projections, so neither is repeated per derived column or predicate.
    ``default_nulls`` overrides the feed's rule for missing numbers, and
    ``keep_message`` keeps the parsed text struct as column ``_msg``.
    """
    default = spec.default_nulls if default_nulls is None else default_nulls
    value = F.col(value_col)
    parsed_struct = decode_object(value, spec.fields)
    keep = [F.col(c) for c in df.columns]
    staged = df.select(*keep, F.inline(F.array(F.struct(parsed_struct.alias(PARSED)))))
    msg = F.col(PARSED)
    time_text = msg.getField(spec.time_field)
    staged = staged.select(
        *keep, msg, F.inline(F.array(F.struct(time_parts(time_text).alias(PARTS))))
    )
    ts = to_zone_millis(wall_clock_millis_from_parts(F.col(PARTS)), zone)
    typed: list[Column] = []
    for name in spec.fields:
        field = msg.getField(name)
        if name in spec.numeric:
            number = to_double(field)
            if default:
                number = F.coalesce(number, F.lit(0.0))
            typed.append(number.alias(name))
        else:
            typed.append(field.alias(name))
    reason = reject_reason(value, msg, spec, ts)
    return staged.select(
        *[F.col(c) for c in df.columns],
        *typed,
        ts.alias("ts"),
        leading_date(time_text).alias("date"),
        reason.alias("reject_reason"),
        *([msg] if keep_message else []),
    )


def accepted_rows(decoded: DataFrame, spec: FeedSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted messages: ``keep`` columns, then the feed's typed columns."""
    return decoded.where(F.col("reject_reason").isNull()).select(*keep, *spec.columns)


def rejected_rows(decoded: DataFrame, keep: Sequence[str] = ("kafka_partition", "kafka_offset"),
                  value_col: str = "value") -> DataFrame:
    """Rejected messages: ``keep`` columns, the raw text unchanged, and the reason."""
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        *keep, F.col(value_col).alias("raw"), "reject_reason"
    )


def raise_on_reject(decoded: DataFrame, label: Column | None = None) -> DataFrame:
    """Fail the job on the first rejected row instead of dropping it.

    The check sits inside a filter, so column pruning cannot remove it, and the
    error names the reason (and ``label``, e.g. file and line, when given).
    """
    reason = F.col("reject_reason")
    message = F.concat(F.lit("rejected line: "), reason)
    if label is not None:
        message = F.concat(message, F.lit(" at "), label)
    return decoded.where(F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message)))


__all__ = ["decode_feed", "accepted_rows", "rejected_rows", "raise_on_reject", "reject_reason"]

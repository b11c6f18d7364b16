"""Second chance for quarantined messages whose time is only written in another form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.feeds import COIN, FLOOR, FeedSpec
from quoteflow.functions import JSON_OPTIONS, epoch_millis, leading_date
from quoteflow.operators.audits import regular_time_text
from quoteflow.operators.ingest import decode_feed
from quoteflow.operators.quotes import POSITION
from quoteflow.plans.common import topic_records
from quoteflow.session import materialize, new_work_dir
from quoteflow.sinks.keyed import position_table

# A date and a time joined by one T.
T_FORM = r"^([ \t]*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})T([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(?![0-9]))"
MILLIS = (1_000_000_000_000, 9_999_999_999_999)   # numbers of 13 digits


def readable_time(text: Column, message: Column, key: str) -> Column:
    """``text`` as the quote time that the ingest reads, if it is one in another
    form: with a T between day and hour, or a bare number of epoch milliseconds.

    The message's text fields hide whether a number was quoted, so it is read
    from the message again as a number, which a quoted one is not.
    """
    options = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    number = F.from_json(message, T.StructType([T.StructField(key, T.LongType())]), options).getField(key)
    return (F.when(text.rlike(T_FORM), F.regexp_replace(text, T_FORM, "$1 $2"))
            .when(number.between(*MILLIS), regular_time_text(number)))


def recovered_rows(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Full rows of rejected messages whose only fault is such a time, with their
    source position; the time key then holds the readable time."""
    late = decode_feed(records, spec).where(F.col("reject_reason") == "bad_time")
    timed = late.withColumn(spec.time_field, readable_time(F.col(spec.time_field), F.col("value"), spec.time_field))
    ts = epoch_millis(F.col(spec.time_field))
    return (timed.withColumn("ts", ts).withColumn("date", leading_date(F.col(spec.time_field)))
            .where(F.col("ts").isNotNull()).select(*POSITION, *spec.columns))


def redrive(spark: SparkSession, base_dir: str, work: str) -> DataFrame:
    """Load the recoverable messages of both feeds into tables in ``work``, each
    record once however often this runs; returns those that this run added."""
    added = []
    for feed, spec in (("coin", COIN), ("floor", FLOOR)):
        table = position_table(spark, f"{work}/{spec.table}")
        rows = table.add(materialize(recovered_rows(topic_records(spark, base_dir, feed), spec), "redrive"))
        added.append(rows.select(F.lit(feed).alias("feed"), *POSITION, F.col(spec.time_field).alias("time_text"), "ts", "date"))
    return added[0].unionByName(added[1])


def quarantine_redrive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined messages of both feeds that load after all once their time is rewritten."""
    return redrive(spark, base_dir, new_work_dir(spark, "quarantine_redrive"))

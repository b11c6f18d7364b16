"""Quote-time text to epoch milliseconds, and UTC calendar helpers.

Quote times are ``yyyy-MM-dd HH:mm:ss`` text read leniently: leading spaces or
tabs are skipped, fields may be unpadded, anything after the seconds that is
not a digit is ignored (a fraction or a zone suffix), and out-of-range fields
roll over, so 30 February is 2 March. The result is computed with integer date
arithmetic, so it never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Y-M-D h:m:s at the start of the text: a 4-digit year, 1 or 2 digits
# elsewhere, one or more spaces before the time, and no digit after the seconds.
TIME_PREFIX = r"^[ \t]*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2} +[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})(?![0-9])"

_MS_PER_DAY = 86_400_000


def time_parts(text: Column) -> Column:
    """The six numeric fields of a quote time as an array of INT, or null.

    Stage this once per row (see ``wall_clock_millis_from_parts``); the regex
    is the costly part.
    """
    stamp = F.regexp_extract(text, TIME_PREFIX, 1)
    return F.when(stamp != "", F.transform(F.split(stamp, "[- :]+"), lambda p: p.cast("int")))


def wall_clock_millis_from_parts(parts: Column) -> Column:
    """Wall-clock milliseconds from ``time_parts``, with out-of-range fields rolled over."""
    year, month, day, hour, minute, second = (parts.getItem(i) for i in range(6))
    # First of the (possibly rolled-over) month, then whole days and seconds.
    month_start = F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1)
    days = F.unix_date(month_start).cast("long") + day - 1
    seconds = days * 86_400 + hour * 3_600 + minute * 60 + second
    return F.when(parts.isNotNull(), seconds * 1_000)


def wall_clock_millis(text: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00 of the wall-clock time in ``text``.

    Null when the text does not start with a quote time.
    """
    return wall_clock_millis_from_parts(time_parts(text))


def to_zone_millis(wall: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds of wall-clock milliseconds read as local time in ``zone``.

    ``zone`` is an IANA name. Times in a skipped or repeated local hour follow
    the JVM's rule for the zone. The session time zone plays no part.
    """
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return wall
    return F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(wall), zone))


def epoch_millis(text: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds of the quote time in ``text``, read in ``zone``."""
    return to_zone_millis(wall_clock_millis(text), zone)


def leading_date(text: Column) -> Column:
    """The text before the first space, kept as it is (not normalised)."""
    return F.substring_index(text, " ", 1)


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / _MS_PER_DAY).cast("int"))


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, independent of the session zone."""
    return utc_date_of_millis(F.unix_millis(ts))


def utc_floor_millis(ms: Column, unit_ms: int) -> Column:
    """Epoch milliseconds floored to a whole unit (minute, hour, ...) as TIMESTAMP."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(unit_ms)))

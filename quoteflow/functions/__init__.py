"""Column expressions built only from Spark's built-in functions.

Every helper takes and returns ``Column`` objects, so it runs inside
whole-stage code generation (JSON decoding aside) and works the same on batch
and streaming DataFrames.
"""

from quoteflow.functions.json_decode import CORRUPT_FIELD, JSON_OPTIONS, decode_object, json_object_ok
from quoteflow.functions.numbers import NULL_NUMBER_TOKENS, NUMERIC_TEXT, number_is_bad, number_is_null_token, to_double
from quoteflow.functions.times import (
    TIME_PREFIX,
    time_parts,
    to_zone_millis,
    wall_clock_millis_from_parts,
    epoch_millis,
    leading_date,
    utc_date_of_millis,
    utc_date_of_timestamp,
    utc_floor_millis,
    wall_clock_millis,
)

__all__ = [
    "CORRUPT_FIELD", "JSON_OPTIONS", "decode_object", "json_object_ok",
    "NULL_NUMBER_TOKENS", "NUMERIC_TEXT", "number_is_bad", "number_is_null_token", "to_double",
    "TIME_PREFIX", "time_parts", "to_zone_millis", "wall_clock_millis_from_parts", "epoch_millis", "leading_date", "utc_date_of_millis", "utc_date_of_timestamp",
    "utc_floor_millis", "wall_clock_millis",
]

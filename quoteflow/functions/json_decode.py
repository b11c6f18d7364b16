"""Decode one JSON object per message into a struct of text fields.

Every key is declared as STRING: a quoted price such as ``"3092.40"`` would
become null under a DOUBLE field, so numbers are decoded as text and coerced
afterwards (see ``numbers``). Bare numbers arrive as their JSON text.

The parser is relaxed the way price producers need: keys may be bare or
single-quoted and comments are allowed. Text after the closing brace is
ignored. Arrays, ``null``, scalars, cut lines and trailing commas land in the
corrupt-record field, which marks the message as malformed. Keys match exactly,
so ``Coin2USD`` is not ``coin2usd``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowComments": "true",
}


def text_schema(fields: Iterable[str]) -> T.StructType:
    """All-STRING schema for ``fields`` plus the corrupt-record field."""
    return T.StructType(
        [T.StructField(f, T.StringType(), True) for f in fields]
        + [T.StructField(CORRUPT_FIELD, T.StringType(), True)]
    )


def decode_object(value: Column, fields: Iterable[str]) -> Column:
    """``from_json`` of ``value`` into a struct of the given text fields."""
    return F.from_json(value, text_schema(fields), JSON_OPTIONS)


def json_object_ok(value: Column, parsed: Column) -> Column:
    """True when ``value`` held exactly one readable JSON object.

    A blank or null value gives a null struct; anything else that is not an
    object sets the corrupt-record field.
    """
    return (
        value.isNotNull()
        & parsed.isNotNull()
        & parsed.getField(CORRUPT_FIELD).isNull()
    )

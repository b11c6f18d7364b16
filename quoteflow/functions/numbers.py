"""Coerce numeric message fields, quoted or bare, to DOUBLE.

Producers send prices as quoted text (``"3092.40"``), bare numbers, JSON null,
the tokens ``""``, ``"null"`` and ``"NULL"``, or text with thousands separators
(``"1,873.25"``). Commas are deleted first. The three tokens mean "no value".
Any other text must be a decimal number, optionally with an exponent, or NaN;
``"abc"``, ``"--"``, ``"N/A"`` or ``"$12"`` make the message bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing number.
NULL_NUMBER_TOKENS = ("", "null", "NULL")

# A decimal number with optional sign, fraction and exponent, or NaN/Infinity.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|Infinity)$"


def _without_commas(text: Column) -> Column:
    return F.regexp_replace(text, ",", "")


def number_is_null_token(text: Column) -> Column:
    """True when the field is present but stands for no value."""
    return _without_commas(text).isin(*NULL_NUMBER_TOKENS)


def number_is_bad(text: Column) -> Column:
    """True when the field is present, not a null token and not numeric."""
    cleaned = _without_commas(text)
    return (
        text.isNotNull()
        & ~cleaned.isin(*NULL_NUMBER_TOKENS)
        & ~cleaned.rlike(NUMERIC_TEXT)
    )


def to_double(text: Column) -> Column:
    """DOUBLE value of a numeric field; null for absent, null tokens or bad text."""
    cleaned = _without_commas(text)
    return (
        F.when(cleaned.isin(*NULL_NUMBER_TOKENS), F.lit(None).cast("double"))
        .when(cleaned.rlike(NUMERIC_TEXT), cleaned.try_cast("double"))
    )

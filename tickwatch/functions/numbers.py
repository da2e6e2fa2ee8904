"""Decimal text handling.

Thresholds and tick numbers arrive as text. A value counts only when its text
is a plain decimal number; anything else (``''``, ``N/A``, ``12,5``, ``--``)
is not a number, rather than whatever a lenient parser would make of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwatch.schemas import DECIMAL

# The patterns end with \z because $ would also match before a final line break.
# Optional minus sign, digits, optional fraction: '12', '12.0', '-4.5000'. Thresholds are written like this.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# Optional sign, digits with at most one point, optional exponent: '+5', '5.', '.5', '1.5e3'. So producers write numbers.
WIRE_DECIMAL = r"^([+-]?)([0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE]([+-]?[0-9]+))?\z"
# Optional sign and digits only.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def decimal_text(text: Column, pattern: str = PLAIN_DECIMAL) -> Column:
    """Text to DECIMAL(20,8), null unless the whole text matches ``pattern``.

    Extra places round half up; a value too large for the type gives null.
    """
    return F.when(text.rlike(pattern), text.try_cast(DECIMAL))


def integer_text(text: Column) -> Column:
    """Text of a whole number to BIGINT, however it is written: '5', '5.0', '1e2'. Null for all other text.

    A number with a point or exponent is whole if the exponent reaches the last digit that isn't a zero.
    """
    digits, exponent = F.regexp_extract(text, WIRE_DECIMAL, 2), F.regexp_extract(text, WIRE_DECIMAL, 3)
    places = F.length(F.regexp_extract(digits, r"\.([0-9]*)", 1))
    nonzero = F.rtrim(F.replace(digits, F.lit("."), F.lit("")), F.lit("0"))
    zeros = F.length(F.replace(digits, F.lit("."), F.lit(""))) - F.length(nonzero)
    shift = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int"))
    whole = (nonzero == "") | (zeros - places + shift >= 0)
    value = F.when(nonzero == "", F.lit(0)).otherwise(text.try_cast("decimal(38,0)").try_cast("bigint"))
    return (F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))
            .when(text.rlike(WIRE_DECIMAL) & whole, value))


def fixed_text(value: Column) -> Column:
    """A DECIMAL(20,8) as text with exactly eight places: '10.50000000', '-1.25000000'."""
    return value.cast(DECIMAL).cast("string")

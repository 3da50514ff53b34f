"""Strict number parsing for raw cell text.

A number is an optional sign, digits with an optional decimal point and an
optional exponent, after trimming white space.  Anything else - currency marks,
thousands separators, ``NaN``, blanks - is not a number.  Parsing goes through
``decimal`` so that ``1d`` or ``NaN`` (which a double cast accepts) are refused.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.text import strip_ws

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Marks removed before parsing under the quality profile.
CURRENCY_MARKS = "$£€,"


def number_from_text(t: Column) -> Column:
    """Parsed double from already trimmed text, null when it is not a number."""
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def decimal_from_text(t: Column, scale: int = 4) -> Column:
    """Number from already trimmed text as ``decimal(18, scale)``, rounded half up."""
    return F.when(t.rlike(NUMBER_PATTERN),
                  F.round(t.try_cast("decimal(38,12)"), scale).try_cast(f"decimal(18,{scale})"))


def product_from_text(a: Column, b: Column) -> Column:
    """Product of two numbers in already trimmed texts as ``decimal(18,4)``, rounded half up once.

    Null when either is not a number or the product has over 14 digits before the point.
    """
    def product(kind: str) -> Column:
        return F.try_multiply(*[F.when(t.rlike(NUMBER_PATTERN), t.try_cast(kind)) for t in (a, b)])
    # Numbers from ten billion need digits that the exact product of nine decimals has no room for.
    return F.round(F.coalesce(product("decimal(19,9)"), product("decimal(38,12)")), 4).try_cast("decimal(18,4)")


def truncated_from_text(t: Column) -> Column:
    """Number in already trimmed text without its fraction, as a long; null if it is none."""
    plain = t.rlike(r"^[+-]?[0-9]*\.?[0-9]*$")
    digits = F.regexp_extract(t, r"^[+-]?[0-9]+", 0)
    whole = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("long"))
    return F.when(t.rlike(NUMBER_PATTERN), F.when(plain, whole).otherwise(t.try_cast("decimal(38,12)").try_cast("long")))


def number_or_null(c: Column) -> Column:
    """Parsed double, or null when the trimmed text is not a number."""
    return number_from_text(strip_ws(c))


def decimal_or_null(c: Column, scale: int = 4) -> Column:
    """Parsed number as ``decimal(18, scale)``, rounded half up; null if not a number."""
    return decimal_from_text(strip_ws(c), scale)


def whole_or_null(c: Column) -> Column:
    """A whole number (``12`` or ``12.0``) as a long, else null."""
    t = strip_ws(c)
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,12)"))
    return F.when(d == F.floor(d), d.try_cast("long"))


def strip_currency(c: Column) -> Column:
    """Remove ``$``, ``£``, ``€`` and commas (quality profile)."""
    return F.translate(c, CURRENCY_MARKS, "")

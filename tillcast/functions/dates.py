"""Date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.text import strip_ws

# YYYY-M-D, optionally followed by T or a space and anything (time, zone); or M/D/YYYY.
ISO_DATE = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[T ].*)?$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def date_or_null(c: Column) -> Column:
    """A real calendar date from ISO or M/D/YYYY text; any time or zone is ignored.

    Impossible dates (2024-02-30) parse to null.
    """
    return date_from_text(strip_ws(c))


def date_from_text(t: Column) -> Column:
    """``date_or_null`` for text that is already trimmed."""
    iso = F.try_to_date(F.regexp_extract(t, ISO_DATE, 1), "yyyy-M-d")
    return F.when(t.rlike(US_DATE), F.try_to_date(t, "M/d/yyyy")).otherwise(iso)


def monday_week(d: Column) -> Column:
    """Week of year counted from the first Monday; earlier days are week 0 (0-53)."""
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d).cast("int")


def is_weekend(d: Column) -> Column:
    return F.when(F.weekday(d) >= 5, 1).otherwise(0).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """Calendar attributes of the date dimension, in table order."""
    return [
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        monday_week(d).alias("week"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    ]


def parse_instant(c: Column) -> Column:
    """ISO-8601 date or date-time (T or space), optional fraction and offset; UTC when no offset.

    Returns null for anything that does not parse, including impossible dates.
    """
    t = strip_ws(c)
    pat = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
    norm = F.regexp_replace(F.regexp_replace(t, " ", "T"), "Z$", "+00:00")
    has_time = t.rlike(r"^.{10}[T ]")
    has_zone = norm.rlike(r"[+-][0-9]{2}:[0-9]{2}$")
    frac = F.regexp_extract(norm, r"\.([0-9]+)", 1)
    base = F.regexp_replace(norm, r"\.[0-9]+", "")
    base = F.when(~has_time, F.concat(base.substr(1, 10), F.lit("T00:00:00"), F.substr(base, F.lit(11))) ).otherwise(base)
    base = F.when(base.rlike(r"T[0-9]{2}:[0-9]{2}($|[+-])"),
                  F.regexp_replace(base, r"(T[0-9]{2}:[0-9]{2})", "$1:00")).otherwise(base)
    base = F.when(has_zone, base).otherwise(F.concat(base, F.lit("+00:00")))
    ts = F.try_to_timestamp(base, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    micros = F.rpad(F.substr(frac, F.lit(1), F.lit(6)), 6, "0")
    ts = F.when(F.length(frac) > 0,
                F.timestamp_micros(F.unix_micros(ts) + micros.cast("long"))).otherwise(ts)
    return F.when(t.rlike(pat), ts)

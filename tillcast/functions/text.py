"""Text expressions: trimming, missing-cell tokens and header normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as "missing" (the pandas default NA tokens that occur in sales files).
MISSING_TOKENS = ["NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A"]

# Unicode white space (the characters Python's str.isspace() accepts); Spark's plain
# trim() removes only the space character.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003"
              "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_RUN_WS = "[" + "".join(f"\\x{{{ord(ch):04X}}}" for ch in WHITESPACE) + "]+"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove all leading and trailing white space, Unicode included."""
    return F.trim(_c(c), F.lit(WHITESPACE))


def cell_or_null(c: str | Column) -> Column:
    """The cell text, or null when absent, empty or a missing-value token."""
    c = _c(c)
    return F.when(~c.isin("", *MISSING_TOKENS), c)


def is_missing(c: str | Column) -> Column:
    return cell_or_null(c).isNull()


def header_upload(c: str | Column) -> Column:
    """Upload profile: trim, lower-case, each white-space run to one underscore."""
    return F.regexp_replace(F.lower(strip_ws(c)), _RUN_WS, "_")


def header_plain(c: str | Column) -> Column:
    """Ad-hoc and quality profiles: trim and lower-case only."""
    return F.lower(strip_ws(c))


def synthetic_product_id(category: Column) -> Column:
    """``PROD_`` plus the first 8 characters of the category, upper-cased, spaces to ``_``."""
    return F.when(category.isNull(), F.lit("PROD_DEFAULT")).otherwise(
        F.concat(F.lit("PROD_"), F.translate(F.upper(F.substring(category, 1, 8)), " ", "_")))

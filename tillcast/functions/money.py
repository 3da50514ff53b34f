"""Money and rounding expressions.

Money is ``decimal(18,4)``; sums are exact decimals, so totals do not depend on
how rows are split across partitions.  Reports round half up to 2 places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
REPORT_MONEY = "decimal(28,2)"


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column, rounded half up to cents."""
    return F.round(F.sum(c), 2).cast(REPORT_MONEY)


def money_round(c: str | Column) -> Column:
    """Round an exact decimal half up to cents."""
    return F.round(c, 2).cast(REPORT_MONEY)


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round a double half up, as a double, after removing binary noise.

    ``1.15 * 144.5`` is stored as 166.17499999999998; going through a decimal with
    10 places first gives the intended 166.175, which rounds half up to 166.18.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.try_cast("decimal(38,10)"), places).cast("double")

"""Dense daily revenue series and the window features built on them.

A daily series has one row per key and calendar day, so its size per key is
bounded by the date span, not by the number of sales.  Windows partitioned by
key are therefore safe even for a tenant that holds a large share of all facts:
the facts are first reduced to daily totals with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import iso_week, is_weekend
from tillcast.functions.money import round_half_up

KEYS = ("tenant_id",)


def _keys(keys: Sequence[str] | None) -> list[str]:
    return list(keys or KEYS)


def daily_totals(facts: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Exact revenue per key and sale date (days with sales only)."""
    k = _keys(keys)
    return facts.groupBy(*k, F.col("date_id").alias("ds")).agg(
        F.sum("total_amount").alias("y_exact"))


def daily_series(facts: DataFrame, keys: Sequence[str] | None = None,
                 end=None) -> DataFrame:
    """Dense ``(keys, ds, y)`` from each key's first to last sale date, zero on empty days.

    ``end`` optionally extends every series to a shared last day.
    """
    k = _keys(keys)
    daily = daily_totals(facts, k).withColumnRenamed("y_exact", "y")
    return fill_days(daily, k, end)


def fill_days(daily: DataFrame, keys: Sequence[str] | None = None, end=None) -> DataFrame:
    """Zero-fill ``(keys, ds, y)`` daily totals between each key's first and last day.

    Each day with sales generates the empty days up to its successor (a window over
    the key's daily rows), so the facts are aggregated once and no spine is joined.
    ``end`` optionally extends every series to a shared last day.
    """
    k = _keys(keys)
    w = Window.partitionBy(*k).orderBy("ds")
    nxt = F.lead("ds").over(w)
    if end is not None:
        nxt = F.coalesce(nxt, F.date_add(F.greatest(F.lit(end).cast("date"), F.col("ds")), 1))
    d = daily.select(*k, "ds", F.coalesce(F.col("y").cast("double"), F.lit(0.0)).alias("y"),
                     nxt.alias("_next"))
    empty_days = F.when(F.col("_next") > F.date_add("ds", 1),
                        F.sequence(F.date_add("ds", 1), F.date_sub("_next", 1),
                                   F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    days = F.concat(F.array(F.struct(F.col("ds").alias("ds"), F.col("y").alias("y"))),
                    F.transform(empty_days, lambda x: F.struct(x.alias("ds"), F.lit(0.0).alias("y"))))
    return d.select(*k, F.explode(days).alias("_d")).select(*k, "_d.ds", "_d.y")


def series_window(keys: Sequence[str] | None = None):
    return Window.partitionBy(*_keys(keys)).orderBy("ds")


def lag_features(series: DataFrame, keys: Sequence[str] | None = None,
                 lags: Sequence[int] = (1, 2, 3, 7, 14)) -> DataFrame:
    """y of 1, 2, 3, 7 and 14 days earlier (null before the series start)."""
    w = series_window(keys)
    return series.select("*", *[F.lag("y", n).over(w).alias(f"lag_{n}") for n in lags])


def rolling_features(series: DataFrame, keys: Sequence[str] | None = None,
                     spans: Sequence[int] = (7, 14, 30)) -> DataFrame:
    """Mean of the previous n days, the day itself excluded; partial windows count."""
    w = series_window(keys)
    return series.select("*", *[F.avg("y").over(w.rowsBetween(-n, -1)).alias(f"rolling_{n}")
                                for n in spans])


def holiday_days(holidays: DataFrame, country: str = "US") -> DataFrame:
    """Distinct holiday dates of one country (a calendar table, bounded by years x countries)."""
    return holidays.where(F.col("country") == country).select("ds").distinct()


def flag_holidays(days: DataFrame, holidays: DataFrame, country: str = "US") -> DataFrame:
    """Add ``is_holiday`` (1/0) to rows with a ``ds`` column."""
    h = holiday_days(holidays, country).withColumn("is_holiday", F.lit(1))
    # A holiday calendar has a handful of rows per year; it is broadcast after a row
    # count check, never because of its name.
    return (days.join(h, "ds", "left")
            .withColumn("is_holiday", F.coalesce("is_holiday", F.lit(0)).cast("int")))


def with_horizon(series: DataFrame, horizon: int = 30,
                 keys: Sequence[str] | None = None) -> DataFrame:
    """Series days plus the ``horizon`` days after each key's last day (``y`` null there)."""
    k = _keys(keys)
    future = (series.groupBy(*k).agg(F.max("ds").alias("last"))
              .select(*k, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "last")
              .select(*k, F.date_add("last", F.col("h")).alias("ds"),
                      F.lit(None).cast("double").alias("y")))
    return series.select(*k, "ds", "y").unionByName(future)


FEATURE_COLUMNS = ["lag_1", "lag_2", "lag_3", "lag_7", "lag_14", "rolling_7", "rolling_14",
                   "rolling_30", "dayofweek", "month", "dayofmonth", "weekofyear", "is_weekend",
                   "is_holiday"]


def calendar_features(df: DataFrame) -> DataFrame:
    d = F.col("ds")
    return df.select("*", F.weekday(d).cast("int").alias("dayofweek"),
                     F.month(d).cast("int").alias("month"),
                     F.dayofmonth(d).cast("int").alias("dayofmonth"),
                     iso_week(d).alias("weekofyear"), is_weekend(d).alias("is_weekend"))


def forecast_features(series: DataFrame, holidays: DataFrame, country: str = "US",
                      keys: Sequence[str] | None = None) -> DataFrame:
    """The 14 model features per day; days with an incomplete feature (the first 14) dropped."""
    k = _keys(keys)
    f = rolling_features(lag_features(series, k), k)
    f = flag_holidays(calendar_features(f), holidays, country)
    return f.select(*k, "ds", "y", *FEATURE_COLUMNS).dropna(subset=FEATURE_COLUMNS)


def holdout_split(series: DataFrame, keys: Sequence[str] | None = None,
                  min_test: int = 7, test_share: float = 0.2) -> DataFrame:
    """Mark the last ``max(7, floor(0.2 n))`` days of each series as test days."""
    k = _keys(keys)
    w = Window.partitionBy(*k)
    n = F.count(F.lit(1)).over(w)
    back = F.row_number().over(Window.partitionBy(*k).orderBy(F.desc("ds")))
    t = F.greatest(F.lit(min_test), F.floor(n * test_share))
    return series.select(*k, "ds", "y", (back <= t).alias("is_test"))


def robust_stats(series: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Per key: n, median, MAD, sample std and the scale used by the robust z-score."""
    k = _keys(keys)
    first = series.groupBy(*k).agg(F.count(F.lit(1)).alias("n"),
                                   F.median("y").alias("median"),
                                   F.stddev_samp("y").alias("std"))
    mad = (series.join(first.select(*k, "median"), k)
           .groupBy(*k).agg(F.median(F.abs(F.col("y") - F.col("median"))).alias("mad")))
    scale = (F.when(F.col("mad") != 0, F.col("mad"))
             .when(F.col("std").isNotNull() & (F.col("std") != 0) & ~F.isnan("std"), F.col("std"))
             .otherwise(F.lit(1.0)))
    return first.join(mad, k).select(*k, "n", "median", "mad", "std", scale.alias("scale"))


def robust_zscore(series: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """``|y - median| / (scale + 1e-8) * 0.6745`` per day."""
    k = _keys(keys)
    st = robust_stats(series, k)
    z = F.abs(F.col("y") - F.col("median")) / (F.col("scale") + F.lit(1e-8)) * F.lit(0.6745)
    return series.join(st, k).select(*k, "ds", "y", "median", z.alias("zscore"), "n")


def series_summary(series: DataFrame, tenants: DataFrame, keys: Sequence[str] | None = None,
                   min_seasonal: int = 14) -> DataFrame:
    """Span, length, mean and std of each series; ``no_data`` for listed keys without sales."""
    k = _keys(keys)
    agg = series.groupBy(*k).agg(F.min("ds").alias("training_start"),
                                 F.max("ds").alias("training_end"),
                                 F.count(F.lit(1)).cast("int").alias("training_days"),
                                 F.avg("y").alias("mean"), F.stddev_samp("y").alias("std"))
    n = F.col("training_days")
    algorithm = (F.when(n.isNull(), F.lit(None))
                 .when(n >= min_seasonal, F.lit("holt_winters"))
                 .otherwise(F.lit("moving_average")))
    return (tenants.join(agg, k, "left")
            .select(*k, F.when(n.isNull(), "no_data").otherwise("ready").alias("status"),
                    algorithm.alias("algorithm"), "training_start", "training_end", "training_days",
                    round_half_up("mean").alias("mean_daily_revenue"),
                    round_half_up(F.when(~F.isnan("std"), F.col("std"))).alias("std_daily_revenue")))

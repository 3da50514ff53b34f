"""Series, feature and anomaly jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import anomalies, series
from tillcast.session import reliable
from tillcast.sources.warehouse import Warehouse

SERIES_CTE = """
d AS (SELECT tenant_id, date_id AS ds, sum(total_amount) AS y FROM fact_sales GROUP BY 1, 2),
b AS (SELECT tenant_id, min(ds) AS lo, max(ds) AS hi FROM d GROUP BY 1),
s AS (SELECT tenant_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM b),
ser AS (SELECT s.tenant_id, s.ds, coalesce(CAST(d.y AS DOUBLE), 0.0) AS y
        FROM s LEFT JOIN d USING (tenant_id, ds))
"""


def _series(spark: SparkSession, root: str) -> DataFrame:
    return series.daily_series(Warehouse(spark, root).fact_sales)


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    return _series(spark, root)


DAILY_SERIES_SQL = "WITH " + SERIES_CTE + "SELECT tenant_id, ds, y FROM ser"


def flag_holidays(spark: SparkSession, root: str, country: str = "US",
                  horizon: int = 30) -> DataFrame:
    wh = Warehouse(spark, root)
    days = series.with_horizon(series.daily_series(wh.fact_sales), horizon)
    return series.flag_holidays(days, wh.holidays, country).select("tenant_id", "ds", "is_holiday")


FLAG_HOLIDAYS_SQL = "WITH " + SERIES_CTE + """,
days AS (SELECT tenant_id, ds FROM ser UNION ALL
         SELECT tenant_id, CAST(hi + INTERVAL (h) DAY AS DATE) FROM b, range(1, 31) r(h)),
h AS (SELECT DISTINCT ds FROM holidays WHERE country = 'US')
SELECT days.tenant_id, days.ds, CASE WHEN h.ds IS NULL THEN 0 ELSE 1 END AS is_holiday
FROM days LEFT JOIN h USING (ds)
"""


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return series.lag_features(_series(spark, root))


LAG_FEATURES_SQL = "WITH " + SERIES_CTE + """
SELECT tenant_id, ds, y,
  lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
  lag(y, 7) OVER w AS lag_7, lag(y, 14) OVER w AS lag_14
FROM ser WINDOW w AS (PARTITION BY tenant_id ORDER BY ds)
"""


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    return series.rolling_features(_series(spark, root)).drop("y")


ROLLING_FEATURES_SQL = "WITH " + SERIES_CTE + """
SELECT tenant_id, ds,
  avg(y) OVER (PARTITION BY tenant_id ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7,
  avg(y) OVER (PARTITION BY tenant_id ORDER BY ds ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rolling_14,
  avg(y) OVER (PARTITION BY tenant_id ORDER BY ds ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_30
FROM ser
"""


def forecast_features(spark: SparkSession, root: str, country: str = "US") -> DataFrame:
    wh = Warehouse(spark, root)
    return series.forecast_features(series.daily_series(wh.fact_sales), wh.holidays, country)


FORECAST_FEATURES_SQL = "WITH " + SERIES_CTE + """,
h AS (SELECT DISTINCT ds FROM holidays WHERE country = 'US'),
f AS (
SELECT tenant_id, ds, y,
  lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
  lag(y, 7) OVER w AS lag_7, lag(y, 14) OVER w AS lag_14,
  avg(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7,
  avg(y) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rolling_14,
  avg(y) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_30
FROM ser WINDOW w AS (PARTITION BY tenant_id ORDER BY ds))
SELECT f.*, CAST(isodow(f.ds) - 1 AS INTEGER) AS dayofweek, CAST(month(f.ds) AS INTEGER) AS month,
  CAST(day(f.ds) AS INTEGER) AS dayofmonth, CAST(weekofyear(f.ds) AS INTEGER) AS weekofyear,
  CASE WHEN isodow(f.ds) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN h.ds IS NULL THEN 0 ELSE 1 END AS is_holiday
FROM f LEFT JOIN h USING (ds)
WHERE lag_14 IS NOT NULL
"""


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return series.holdout_split(_series(spark, root))


HOLDOUT_SPLIT_SQL = "WITH " + SERIES_CTE + """
SELECT tenant_id, ds, y,
  row_number() OVER (PARTITION BY tenant_id ORDER BY ds DESC)
    <= greatest(7, floor(0.2 * count(*) OVER (PARTITION BY tenant_id))) AS is_test
FROM ser
"""


def robust_zscore(spark: SparkSession, root: str) -> DataFrame:
    return series.robust_zscore(_series(spark, root)).drop("n")


ROBUST_STATS_CTE = """,
m AS (SELECT tenant_id, median(y) AS med, stddev_samp(y) AS sd, count(*) AS n FROM ser GROUP BY 1),
mad AS (SELECT ser.tenant_id, median(abs(y - med)) AS mad FROM ser JOIN m USING (tenant_id) GROUP BY 1),
st AS (SELECT m.*, CASE WHEN mad <> 0 THEN mad WHEN sd IS NOT NULL AND sd <> 0 THEN sd ELSE 1.0 END AS scale
       FROM m JOIN mad USING (tenant_id)),
z AS (SELECT ser.tenant_id, ds, y, med, abs(y - med) / (scale + 1e-8) * 0.6745 AS zscore, n
      FROM ser JOIN st USING (tenant_id))
"""

ROBUST_ZSCORE_SQL = "WITH " + SERIES_CTE + ROBUST_STATS_CTE + """
SELECT tenant_id, ds, y, med AS median, zscore FROM z
"""


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return series.series_summary(series.daily_series(wh.fact_sales), wh.tenants())


def detect_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    return anomalies.detect_anomalies(_series(spark, root), threshold)


DETECT_ANOMALIES_SQL = "WITH " + SERIES_CTE + ROBUST_STATS_CTE + """
SELECT tenant_id, ds AS date, round(y, 2) AS value, round(zscore, 4) AS zscore,
  least(1.0, round(zscore / 6.0, 4)) AS severity,
  CASE WHEN y > med THEN 'spike' ELSE 'drop' END AS direction,
  CASE WHEN med <> 0 THEN round(100.0 * abs(y - med) / (med + 1e-8), 1) END AS pct_diff
FROM z WHERE n >= 7 AND zscore > 3
"""


def anomaly_drivers(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Which product categories made each anomalous day."""
    wh = Warehouse(spark, root)
    return anomalies.anomaly_drivers(reliable(anomalies.category_days(wh.fact_sales, wh.dim_products)), threshold)


ANOMALY_DRIVERS_SQL = "WITH " + SERIES_CTE + ROBUST_STATS_CTE + """,
c AS (SELECT f.tenant_id, f.date_id AS date, coalesce(p.category, 'Unknown') AS category, sum(f.total_amount) AS revenue
      FROM fact_sales f LEFT JOIN dim_products p USING (tenant_id, product_id) GROUP BY 1, 2, 3),
u AS (SELECT tenant_id, category, CAST(sum(revenue) AS DOUBLE) / n AS usual FROM c JOIN m USING (tenant_id) GROUP BY 1, 2, n)
SELECT z.tenant_id, z.ds AS date, u.category, coalesce(c.revenue, 0) AS revenue, usual,
       CAST(coalesce(c.revenue, 0) AS DOUBLE) - usual AS difference
FROM z JOIN u USING (tenant_id) LEFT JOIN c ON c.tenant_id = z.tenant_id AND c.date = z.ds AND c.category = u.category
WHERE z.n >= 7 AND z.zscore > 3
"""


def list_events(spark: SparkSession, root: str, event_type: str | None = "anomaly") -> DataFrame:
    return anomalies.list_events(Warehouse(spark, root).forecast_events, event_type)


LIST_EVENTS_SQL = """
SELECT tenant_id, id, date, type, severity, description, created_at FROM forecast_events
WHERE type = 'anomaly' ORDER BY tenant_id, date DESC, id DESC
"""


def recent_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.recent_anomalies(Warehouse(spark, root).forecast_events)


RECENT_ANOMALIES_SQL = """
WITH a AS (SELECT * FROM forecast_events WHERE type = 'anomaly'),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY date DESC, id DESC) AS rn_new,
             row_number() OVER (PARTITION BY tenant_id ORDER BY date, id) AS rn_old FROM a)
SELECT tenant_id, 'latest' AS list, CAST(rn_new AS INTEGER) AS rank, id, date, severity, description
FROM r WHERE rn_new <= 3
UNION ALL
SELECT tenant_id, 'earliest', CAST(rn_old AS INTEGER), id, date, severity, description
FROM r WHERE rn_old <= 5
"""


SERIES_SUMMARY_SQL = "WITH " + SERIES_CTE + """,
t AS (SELECT tenant_id FROM app_clients UNION SELECT tenant_id FROM fact_sales),
a AS (SELECT tenant_id, min(ds) AS training_start, max(ds) AS training_end,
             CAST(count(*) AS INTEGER) AS training_days,
             CAST(round(CAST(avg(y) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS mean_daily_revenue,
             CAST(round(CAST(stddev_samp(y) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS std_daily_revenue
      FROM ser GROUP BY 1)
SELECT t.tenant_id, CASE WHEN a.training_days IS NULL THEN 'no_data' ELSE 'ready' END AS status,
       CASE WHEN a.training_days IS NULL THEN NULL WHEN a.training_days >= 14 THEN 'holt_winters'
            ELSE 'moving_average' END AS algorithm,
       a.training_start, a.training_end, a.training_days, a.mean_daily_revenue, a.std_daily_revenue
FROM t LEFT JOIN a USING (tenant_id) WHERE t.tenant_id IS NOT NULL
"""

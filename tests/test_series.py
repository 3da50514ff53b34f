import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillcast.operators import series as S
from tillcast.plans import series as P

from conftest import assert_matches_sql

CASES = [
    ("daily_series", P.daily_series, P.DAILY_SERIES_SQL),
    ("flag_holidays", P.flag_holidays, P.FLAG_HOLIDAYS_SQL),
    ("lag_features", P.lag_features, P.LAG_FEATURES_SQL),
    ("rolling_features", P.rolling_features, P.ROLLING_FEATURES_SQL),
    ("forecast_features", P.forecast_features, P.FORECAST_FEATURES_SQL),
    ("holdout_split", P.holdout_split, P.HOLDOUT_SPLIT_SQL),
    ("robust_zscore", P.robust_zscore, P.ROBUST_ZSCORE_SQL),
    ("list_events", P.list_events, P.LIST_EVENTS_SQL),
    ("recent_anomalies", P.recent_anomalies, P.RECENT_ANOMALIES_SQL),
    ("series_summary", P.series_summary, P.SERIES_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_series_job_matches_sql(spark, sf_mid, name, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


def test_detect_anomalies_matches_sql(spark, sf_mid):
    df = P.detect_anomalies(spark, sf_mid).drop("description")
    assert_matches_sql(df, sf_mid, P.DETECT_ANOMALIES_SQL)


def _facts(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame(
        [(t, dt.date(2024, 1, 1) + dt.timedelta(days=i), Decimal(str(v))) for t, i, v in rows],
        "tenant_id string, date_id date, total_amount decimal(18,4)")


def test_gap_fill_and_trading_day_average(spark):
    s = S.daily_series(_facts(spark, [("a", 0, 10), ("a", 2, 20)])).orderBy("ds").collect()
    assert [r.y for r in s] == [10.0, 0.0, 20.0]


def test_holdout_sizes(spark):
    f = _facts(spark, [("a", i, 1) for i in range(40)] + [("b", i, 1) for i in range(5)])
    h = S.holdout_split(S.daily_series(f)).groupBy("tenant_id").agg(
        F.count_if("is_test").alias("t")).orderBy("tenant_id").collect()
    assert [r.t for r in h] == [8, 5]

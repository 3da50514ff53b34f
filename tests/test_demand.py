"""Demand jobs against SQL, hand-worked cases and their laws."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillcast.operators import demand
from tillcast.plans import demand as D
from tillcast.plans import reviews as R
from tillcast.plans import series as S

from conftest import assert_matches_sql

FACTS = "tenant_id string, customer_id string, date_id date, product_id string, quantity long, total_amount decimal(18,4)"
START = dt.date(2024, 1, 1)


def facts(spark, rows):
    return spark.createDataFrame([("t", c, START + dt.timedelta(d), p, q, Decimal(str(a))) for c, d, p, q, a in rows], FACTS)


@pytest.mark.parametrize("job, sql", [
    (D.price_elasticity, D.PRICE_ELASTICITY_SQL), (D.bought_together, D.BOUGHT_TOGETHER_SQL),
    (S.anomaly_drivers, S.ANOMALY_DRIVERS_SQL), (R.outdated_forecasts, R.OUTDATED_FORECASTS_SQL)])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


def test_elasticity_of_exact_demand_curves(spark):
    rows = [("c", 31 * m, p, round(4096 * scale * 2 ** (-2 * m)), round(4096 * scale * 2 ** (-2 * m)) * price * 2 ** m)
            for p, scale, price in (("a", 1, 1), ("b", 4, 10)) for m in range(4)]
    rows += [("c", 0, "fixed", 5, 50), ("c", 40, "fixed", 9, 90), ("c", 0, "free", 5, 0), ("c", 40, "back", -5, -50)]
    got, = demand.price_elasticity(facts(spark, rows)).collect()
    assert got["elasticity"] == pytest.approx(-2) and tuple(got)[2:] == (2, 8)
    none, = demand.price_elasticity(facts(spark, rows[8:])).collect()
    assert tuple(none) == ("t", None, 0, 0)


def test_baskets_count_products_once(spark):
    rows = [("x", 0, "b", 1, 1), ("x", 0, "a", 2, 1), ("x", 0, "a", 9, 1), ("y", 0, "a", 1, 1), ("y", 1, "b", 1, 1),
            ("x", 1, "a", 1, 1), ("x", 1, "b", 0, 1), ("CUST_DEFAULT", 0, "a", 1, 1), ("CUST_DEFAULT", 0, "b", 1, 1)]
    assert [tuple(r) for r in demand.bought_together(facts(spark, rows)).collect()] == [("t", "a", "b", 1, 3, 2, 4 / 6)]


def test_drivers_add_up_to_the_day(spark, sf_mid):
    out = S.anomaly_drivers(spark, sf_mid).groupBy("tenant_id", "date").agg(
        F.sum("revenue").cast("double").alias("revenue"), F.sum("usual").alias("usual"))
    series = S.daily_series(spark, sf_mid).withColumnRenamed("ds", "date")
    mean = series.groupBy("tenant_id").agg(F.avg("y").alias("mean"))
    rows = out.join(series, ["tenant_id", "date"]).join(mean, "tenant_id").select("revenue", "y", "usual", "mean").collect()
    assert len(rows) == S.detect_anomalies(spark, sf_mid).count() > 0
    for revenue, y, usual, average in rows:
        assert revenue == pytest.approx(y) and usual == pytest.approx(average)


def test_demand_of_steady_products(spark):
    rows = [("c", d, p, n, 1) for d in range(730) for p, n in (("a", 3), ("b", 50))]
    for r in demand.product_demand(facts(spark, rows)).collect():
        assert r["test_forecast"] == pytest.approx(r["test_actual"]) == pytest.approx(r["forecast"])


def test_demand_forecast_is_about_as_good_as_repeating_last_month(spark, sf_mid):
    stored = spark.read.parquet(f"{sf_mid}/fact_sales.parquet")
    last = stored.groupBy("tenant_id").agg(F.max("date_id").alias("last"))
    before = stored.join(last, "tenant_id").where(F.datediff("last", "date_id").between(28, 55)).groupBy(
        "tenant_id", "product_id").agg(F.greatest(F.lit(0), F.sum("quantity")).alias("before"))
    rows = D.product_demand(spark, sf_mid).join(before, ["tenant_id", "product_id"], "left").na.fill(0).collect()
    error = lambda name: sum((math.log1p(r[name]) - math.log1p(r["test_actual"])) ** 2 for r in rows) / len(rows)
    assert error("test_forecast") <= error("before")


def test_test_period_does_not_leak(spark):
    rows = [("c", d, "a", 2, 1) for d in range(100)]
    changed = rows[:72] + [("c", d, "a", 99, 1) for d in range(72, 100)]
    first, second = (demand.product_demand(facts(spark, x)).first() for x in (rows, changed))
    assert first["test_forecast"] == second["test_forecast"] and first["forecast"] < second["forecast"]

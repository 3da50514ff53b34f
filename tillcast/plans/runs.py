"""Jobs over stored forecast runs, scenarios and per-tenant table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import runs, scenarios
from tillcast.sources.warehouse import Warehouse


def latest_forecast(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return runs.latest_forecast(wh.forecast_runs, wh.forecast_values)


LATEST_CTE = """
lr AS (SELECT * FROM forecast_runs r
       WHERE id = (SELECT max(id) FROM forecast_runs r2 WHERE r2.tenant_id = r.tenant_id)),
lf AS (SELECT lr.tenant_id, lr.id AS run_id, lr.algorithm, lr.horizon, lr.mae, lr.rmse, lr.mape,
              lr.created_at, v.ds, v.yhat, v.yhat_lower, v.yhat_upper
       FROM lr JOIN (SELECT DISTINCT * FROM forecast_values) v ON v.run_id = lr.id)
"""

LATEST_FORECAST_SQL = "WITH " + LATEST_CTE + "SELECT * FROM lf ORDER BY tenant_id, ds"


def forecast_trend(spark: SparkSession, root: str) -> DataFrame:
    return runs.forecast_trend(latest_forecast(spark, root))


FORECAST_TREND_SQL = "WITH " + LATEST_CTE + """,
d AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY ds) AS day FROM lf),
a AS (SELECT tenant_id, run_id, count(*) AS n, sum(yhat) FILTER (WHERE day <= 7) AS w1,
             sum(yhat) FILTER (WHERE day > 7 AND day <= 14) AS w2 FROM d GROUP BY 1, 2)
SELECT tenant_id, run_id, (w2 - w1) / w1 * 100 AS pct_change,
       CASE WHEN w2 > w1 THEN 'increase' ELSE 'decrease' END AS direction
FROM a WHERE n >= 14 AND w1 > 0 AND abs((w2 - w1) / w1 * 100) > 2
"""


def ensemble_weights(spark: SparkSession, root: str) -> DataFrame:
    maes = runs.component_maes_from_runs(Warehouse(spark, root).forecast_runs)
    return runs.ensemble_weights(maes)


COMPONENT_CTE = """
m(model, algorithm) AS (VALUES ('short_term', 'Moving Average'), ('prophet', 'Prophet'),
                              ('holt_winters', 'Holt-Winters')),
g AS (SELECT DISTINCT r.tenant_id, m.model, m.algorithm FROM forecast_runs r, m),
c AS (SELECT g.tenant_id, g.model,
             (SELECT r.mae FROM forecast_runs r
              WHERE r.tenant_id = g.tenant_id AND r.algorithm = g.algorithm
              ORDER BY r.id DESC LIMIT 1) AS mae FROM g),
w AS (SELECT tenant_id, model, mae,
             CASE WHEN mae IS NOT NULL AND isfinite(mae) AND mae < 1e12 THEN 1.0 / (mae + 1e-8) END AS inv
      FROM c),
wt AS (SELECT tenant_id, model, mae,
              CASE WHEN sum(inv) OVER (PARTITION BY tenant_id) IS NULL THEN round(1.0 / 3, 4)
                   ELSE coalesce(round(inv / sum(inv) OVER (PARTITION BY tenant_id), 4), 0.0) END AS weight
       FROM w)
"""

ENSEMBLE_WEIGHTS_SQL = "WITH " + COMPONENT_CTE + "SELECT * FROM wt"


def ensemble_metrics(spark: SparkSession, root: str) -> DataFrame:
    r = Warehouse(spark, root).forecast_runs
    w = runs.ensemble_weights(runs.component_maes_from_runs(r))
    return runs.ensemble_metrics(w, runs.holt_winters_mape_from_runs(r))


ENSEMBLE_METRICS_SQL = "WITH " + COMPONENT_CTE + """,
hw AS (SELECT r.tenant_id, r.mape FROM forecast_runs r WHERE r.algorithm = 'Holt-Winters'
       AND r.id = (SELECT max(id) FROM forecast_runs r2 WHERE r2.tenant_id = r.tenant_id
                   AND r2.algorithm = 'Holt-Winters')),
a AS (SELECT tenant_id,
             round(avg(mae) FILTER (WHERE isfinite(mae)), 2) AS mae,
             round(sqrt(avg(mae * mae) FILTER (WHERE isfinite(mae))), 2) AS rmse,
             map_from_entries(list(struct_pack(k := model, v := weight))) AS weights
      FROM wt GROUP BY 1)
SELECT a.tenant_id, a.mae, a.rmse, hw.mape, a.weights FROM a LEFT JOIN hw USING (tenant_id)
"""


def warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    return runs.warehouse_runs(Warehouse(spark, root).forecast_runs)


def scenario_multiplier(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.scenario_multiplier(Warehouse(spark, root).scenarios)


SCENARIO_MULTIPLIER_SQL = """
SELECT scenario_id, tenant_id,
  (1 + coalesce(price_change_pct, 0) / 100) * (1 - 1.5 * coalesce(price_change_pct, 0) / 100)
  * (1 + coalesce(demand_shock_pct, 0) / 100) * (1 + coalesce(promo_boost_pct, 0) / 100) AS multiplier
FROM scenarios
"""


def scenario_corridor(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    base = runs.latest_forecast(wh.forecast_runs, wh.forecast_values)
    return scenarios.scenario_corridor(wh.scenarios, base)


SCENARIO_CORRIDOR_SQL = "WITH " + LATEST_CTE + """,
sp AS (SELECT tenant_id,
              greatest(1.0, avg((coalesce(yhat_upper, yhat) - coalesce(yhat_lower, yhat)) / 2.56)) AS sb
       FROM lf GROUP BY 1),
sc AS (SELECT scenario_id, tenant_id, residual_std,
  (1 + coalesce(price_change_pct, 0) / 100) * (1 - 1.5 * coalesce(price_change_pct, 0) / 100)
  * (1 + coalesce(demand_shock_pct, 0) / 100) * (1 + coalesce(promo_boost_pct, 0) / 100) AS m
  FROM scenarios)
SELECT sc.scenario_id, sc.tenant_id, lf.ds,
  CAST(round(CAST(greatest(0.0, lf.yhat * sc.m - 1.2815515655 * coalesce(sc.residual_std, sp.sb))
               AS DECIMAL(38, 10)), 2) AS DOUBLE) AS p10,
  CAST(round(CAST(greatest(0.0, lf.yhat * sc.m) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS p50,
  CAST(round(CAST(greatest(0.0, lf.yhat * sc.m + 1.2815515655 * coalesce(sc.residual_std, sp.sb))
               AS DECIMAL(38, 10)), 2) AS DOUBLE) AS p90
FROM sc JOIN sp USING (tenant_id) JOIN lf USING (tenant_id)
"""


def busiest_tenant(facts: DataFrame) -> str | None:
    """The tenant with the most fact rows (ties: smallest id); a one-row aggregate."""
    row = (facts.groupBy("tenant_id").count()
           .orderBy(F.desc("count"), "tenant_id").select("tenant_id").first())
    return row[0] if row else None


def scan_tenant(spark: SparkSession, root: str, tenant: str | None = None) -> DataFrame:
    """Row and distinct-key counts of one tenant's tables, read with a tenant filter."""
    wh = Warehouse(spark, root)
    tenant = tenant if tenant is not None else busiest_tenant(wh.fact_sales)
    parts = []
    for table, key in (("fact_sales", "sale_id"), ("dim_products", "product_id"),
                       ("dim_customers", "customer_id")):
        df = getattr(wh, table).where(F.col("tenant_id") == F.lit(tenant))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count_distinct(key).alias("distinct_keys"))
                     .select(F.lit(tenant).alias("tenant_id"), F.lit(table).alias("table_name"),
                             "row_count", "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SCAN_TENANT_SQL = """
WITH t AS (SELECT tenant_id FROM fact_sales GROUP BY 1 ORDER BY count(*) DESC, tenant_id LIMIT 1)
SELECT (SELECT tenant_id FROM t) AS tenant_id, 'fact_sales' AS table_name, count(*) AS row_count,
       count(DISTINCT sale_id) AS distinct_keys FROM fact_sales WHERE tenant_id = (SELECT tenant_id FROM t)
UNION ALL
SELECT (SELECT tenant_id FROM t), 'dim_products', count(*), count(DISTINCT product_id)
FROM dim_products WHERE tenant_id = (SELECT tenant_id FROM t)
UNION ALL
SELECT (SELECT tenant_id FROM t), 'dim_customers', count(*), count(DISTINCT customer_id)
FROM dim_customers WHERE tenant_id = (SELECT tenant_id FROM t)
"""

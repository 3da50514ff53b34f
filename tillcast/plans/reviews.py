"""Jobs that look back at stored forecasts, events, customers and broken sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import reviews, series
from tillcast.session import new_run_dir
from tillcast.sources.warehouse import Warehouse


def stored_run_accuracy(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reviews.stored_run_accuracy(wh.forecast_runs, wh.forecast_values, series.daily_series(wh.fact_sales))


def outdated_forecasts(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reviews.outdated_forecasts(wh.forecast_runs, wh.fact_sales)


OUTDATED_FORECASTS_SQL = """
WITH r AS (SELECT * FROM forecast_runs QUALIFY id = max(id) OVER (PARTITION BY tenant_id)),
s AS (SELECT f.tenant_id, f.total_amount AS t,
             CASE WHEN r.training_end IS NULL OR f.date_id > r.training_end THEN 'new'
                  WHEN f.loaded_at > r.created_at THEN 'late' ELSE 'known' END AS kind
      FROM fact_sales f LEFT JOIN r USING (tenant_id)),
g AS (SELECT tenant_id, count(*) FILTER (kind = 'new') AS new_sales, sum(t) FILTER (kind = 'new') AS new_revenue,
             count(*) FILTER (kind = 'late') AS late_sales, sum(t) FILTER (kind = 'late') AS late_revenue,
             sum(t) FILTER (kind = 'known') AS known_revenue FROM s GROUP BY 1)
SELECT tenant_id, r.id AS run_id, r.created_at, r.training_end, coalesce(new_sales, 0) AS new_sales,
       coalesce(new_revenue, 0) AS new_revenue, coalesce(late_sales, 0) AS late_sales,
       coalesce(late_revenue, 0) AS late_revenue, coalesce(known_revenue, 0) AS known_revenue
FROM r FULL JOIN g USING (tenant_id)
"""


def event_impact(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reviews.event_impact(wh.forecast_events, series.daily_series(wh.fact_sales))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return reviews.customer_cohorts(Warehouse(spark, root).fact_sales)


def sales_integrity(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Write sales with missing links to the ``quarantine`` folder and report what they lack.

    The stored tables stay as they are; an earlier quarantine in the folder is replaced.
    """
    wh = Warehouse(spark, root)
    folder = quarantine or new_run_dir(spark, "quarantined-sales")
    reviews.dangling_sales(wh.fact_sales, wh.dim_products, wh.dim_customers).write.mode("overwrite").parquet(folder)
    return reviews.sales_integrity(spark.read.parquet(folder))

"""Report jobs: read a warehouse folder, run one report for every tenant.

Each job takes ``(spark, root)`` where ``root`` is the warehouse folder.  The
``*_SQL`` constants state the same results in plain SQL over the tables (used
by the test-suite as an independent check with DuckDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import accounts, reports
from tillcast.sources.warehouse import Warehouse


def kpis(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.kpis(wh.fact_sales, wh.tenants())


KPIS_SQL = """
WITH t AS (SELECT tenant_id FROM app_clients UNION SELECT tenant_id FROM fact_sales),
a AS (SELECT tenant_id, count(*) n, round(sum(total_amount), 2) rev,
             round(sum(total_amount) / count(*), 2) aov, sum(quantity) units,
             count(DISTINCT customer_id) c, count(DISTINCT product_id) p
      FROM fact_sales GROUP BY tenant_id)
SELECT t.tenant_id, coalesce(n, 0) AS total_orders, rev AS total_revenue, aov AS avg_order_value,
       CAST(units AS BIGINT) AS total_units_sold, coalesce(c, 0) AS unique_customers,
       coalesce(p, 0) AS unique_products
FROM t LEFT JOIN a USING (tenant_id) WHERE t.tenant_id IS NOT NULL
"""


def tenant_has_data(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.tenant_has_data(wh.fact_sales, wh.tenants())


TENANT_HAS_DATA_SQL = """
WITH t AS (SELECT tenant_id FROM app_clients UNION SELECT tenant_id FROM fact_sales),
a AS (SELECT tenant_id, count(*) n, round(sum(total_amount), 2) rev FROM fact_sales GROUP BY 1)
SELECT t.tenant_id, coalesce(n, 0) AS row_count, rev AS revenue, coalesce(n, 0) > 0 AS has_data
FROM t LEFT JOIN a USING (tenant_id) WHERE t.tenant_id IS NOT NULL
"""


def sales_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_daily(Warehouse(spark, root).fact_sales)


SALES_DAILY_SQL = """
SELECT tenant_id, strftime(date_id, '%Y-%m-%d') AS period, round(sum(total_amount), 2) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2
"""


def sales_weekly(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_weekly(Warehouse(spark, root).fact_sales)


SALES_WEEKLY_SQL = """
SELECT tenant_id, strftime(date_id, '%Y-W%W') AS period, round(sum(total_amount), 2) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2
"""


def sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_monthly(Warehouse(spark, root).fact_sales)


SALES_MONTHLY_SQL = """
SELECT tenant_id, strftime(date_id, '%Y-%m') AS period, round(sum(total_amount), 2) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2
"""


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_region(Warehouse(spark, root).fact_sales)


SALES_BY_REGION_SQL = """
SELECT tenant_id, region, round(sum(total_amount), 2) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS order_count,
       count(DISTINCT customer_id) AS customers
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2
"""


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.sales_by_category(wh.fact_sales, wh.dim_products)


SALES_BY_CATEGORY_SQL = """
SELECT f.tenant_id, p.category, round(sum(f.total_amount), 2) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold
FROM fact_sales f JOIN dim_products p USING (tenant_id, product_id)
GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2
"""


def sales_with_dimension(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.sales_with_dimension(wh.fact_sales, wh.dim_products)


SALES_WITH_DIMENSION_SQL = """
SELECT f.tenant_id, f.sale_id, f.date_id, f.product_id, p.name, p.category, f.quantity, f.total_amount
FROM fact_sales f JOIN dim_products p USING (tenant_id, product_id)
"""


def top_products(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.top_products(wh.fact_sales, wh.dim_products, limit)


TOP_PRODUCTS_SQL = """
WITH a AS (
  SELECT f.tenant_id, f.product_id, p.name, p.category, sum(f.total_amount) AS rev,
         CAST(sum(f.quantity) AS BIGINT) AS units_sold, count(*) AS order_count
  FROM fact_sales f JOIN dim_products p USING (tenant_id, product_id)
  GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY rev DESC, product_id) AS rank FROM a)
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, product_id, name, category, round(rev, 2) AS revenue,
       units_sold, order_count
FROM r WHERE rank <= 10
"""


def customers_with_sales(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.customers_with_sales(wh.fact_sales, wh.dim_customers)


CUSTOMERS_WITH_SALES_SQL = """
WITH a AS (SELECT tenant_id, customer_id, count(*) n, sum(total_amount) rev FROM fact_sales GROUP BY 1, 2)
SELECT c.tenant_id, c.customer_id, coalesce(a.n, 0) AS order_count, round(a.rev, 2) AS revenue
FROM dim_customers c LEFT JOIN a USING (tenant_id, customer_id)
"""


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.customer_value(wh.fact_sales, wh.dim_customers)


CUSTOMER_VALUE_SQL = """
WITH a AS (SELECT tenant_id, customer_id, count(*) n, sum(total_amount) rev FROM fact_sales GROUP BY 1, 2)
SELECT c.tenant_id, c.customer_id, c.name, c.region, c.country, coalesce(a.n, 0) AS order_count,
       round(a.rev, 2) AS lifetime_value
FROM dim_customers c LEFT JOIN a USING (tenant_id, customer_id)
"""


def customer_page(spark: SparkSession, root: str, page: int = 1, per_page: int = 20) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.customer_page(wh.fact_sales, wh.dim_customers, page, per_page)


CUSTOMER_PAGE_SQL = """
WITH a AS (SELECT tenant_id, customer_id, count(*) n, sum(total_amount) rev FROM fact_sales GROUP BY 1, 2),
v AS (SELECT c.tenant_id, c.customer_id, c.name, c.region, c.country, coalesce(a.n, 0) AS order_count,
             round(a.rev, 2) AS lifetime_value
      FROM dim_customers c LEFT JOIN a USING (tenant_id, customer_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY lifetime_value DESC NULLS LAST,
                                   customer_id) AS position FROM v)
SELECT tenant_id, CAST(position AS INTEGER) AS position, customer_id, name, region, country,
       order_count, lifetime_value
FROM r WHERE position BETWEEN 1 AND 20
"""


def trading_day_average(spark: SparkSession, root: str) -> DataFrame:
    return reports.trading_day_average(Warehouse(spark, root).fact_sales)


TRADING_DAY_AVERAGE_SQL = """
SELECT tenant_id, count(DISTINCT date_id) AS trading_days,
       round(sum(total_amount) / count(DISTINCT date_id), 2) AS avg_daily_revenue
FROM fact_sales GROUP BY 1
"""


def enrich_region(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.enrich_region(wh.fact_sales, wh.dim_customers)


ENRICH_REGION_SQL = """
SELECT f.tenant_id, f.sale_id, f.customer_id, f.region AS fact_region,
       coalesce(c.region, 'Unknown') AS customer_region
FROM fact_sales f LEFT JOIN dim_customers c USING (tenant_id, customer_id)
"""


def sales_detail(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.sales_detail(wh.fact_sales, wh.dim_products, wh.dim_customers)


SALES_DETAIL_SQL = """
SELECT f.tenant_id, f.sale_id, f.date_id, p.name AS product, p.category, c.name AS customer,
       c.region, f.quantity, f.unit_price, f.total_amount
FROM fact_sales f JOIN dim_products p USING (tenant_id, product_id)
JOIN dim_customers c USING (tenant_id, customer_id)
"""


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return reports.date_dimension(Warehouse(spark, root).fact_sales)


DATE_DIMENSION_SQL = """
SELECT DISTINCT tenant_id, date_id, CAST(year(date_id) AS INTEGER) AS year,
       CAST(quarter(date_id) AS INTEGER) AS quarter, CAST(month(date_id) AS INTEGER) AS month,
       strftime(date_id, '%B') AS month_name, CAST(strftime(date_id, '%W') AS INTEGER) AS week,
       CAST(day(date_id) AS INTEGER) AS day, strftime(date_id, '%A') AS day_name,
       CASE WHEN isodow(date_id) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM fact_sales
"""


def account_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_status_counts(Warehouse(spark, root).app_users)


ACCOUNT_STATUS_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE role = 'client') AS total_users,
       count(*) FILTER (WHERE role = 'client' AND status = 'approved') AS approved,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'disabled') AS disabled
FROM app_users
"""


def account_roster(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return accounts.account_roster(wh.app_users, wh.app_clients)


ACCOUNT_ROSTER_SQL = """
SELECT u.id, u.email, u.business_name, u.status, u.created_at, u.last_activity_at, c.db_path, c.tenant_id
FROM app_users u LEFT JOIN app_clients c ON c.user_id = u.id
WHERE u.role = 'client' ORDER BY u.created_at DESC, u.id
"""


def admin_analytics(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return accounts.admin_analytics(wh.app_users, wh.app_clients)


ADMIN_ANALYTICS_SQL = """
WITH k AS (SELECT count(*) FILTER (WHERE role = 'client') AS total_clients,
       count(*) FILTER (WHERE role = 'client' AND status = 'approved') AS approved_clients,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'disabled') AS disabled FROM app_users)
SELECT u.id, u.email, u.business_name, u.status, u.created_at, u.last_activity_at, c.db_path, c.tenant_id,
       k.total_clients, k.approved_clients, k.pending, k.disabled
FROM app_users u LEFT JOIN app_clients c ON c.user_id = u.id, k
WHERE u.role = 'client' ORDER BY u.created_at DESC, u.id
"""


def list_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.list_accounts(Warehouse(spark, root).app_users)


LIST_ACCOUNTS_SQL = """
SELECT 'all' AS view, id, email, role, status, business_name, created_at, last_login_at FROM app_users
UNION ALL
SELECT 'pending', id, email, role, status, business_name, created_at, last_login_at FROM app_users
WHERE status = 'pending'
"""


def inactive_accounts(spark: SparkSession, root: str,
                      as_of: str = "2027-01-01T00:00:00Z") -> DataFrame:
    return accounts.inactive_accounts(Warehouse(spark, root).app_users, as_of)


def client_dashboard(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return accounts.client_dashboard(wh.app_clients, wh.fact_sales, wh.forecast_runs)


CLIENT_DASHBOARD_SQL = """
WITH a AS (SELECT tenant_id, count(*) n, round(sum(total_amount), 2) rev,
           count(DISTINCT customer_id) c, count(DISTINCT product_id) p FROM fact_sales GROUP BY 1),
r AS (SELECT tenant_id, max(id) AS latest_run_id FROM forecast_runs GROUP BY 1)
SELECT k.tenant_id, k.user_id, coalesce(a.n, 0) > 0 AS has_data, coalesce(a.n, 0) AS total_orders,
       a.rev AS total_revenue, coalesce(a.c, 0) AS unique_customers, coalesce(a.p, 0) AS unique_products,
       r.latest_run_id
FROM app_clients k LEFT JOIN a USING (tenant_id) LEFT JOIN r USING (tenant_id)
"""


def category_monthly(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.category_monthly(wh.fact_sales, wh.dim_products)


CATEGORY_MONTHLY_SQL = """
WITH m AS (
  SELECT f.tenant_id, p.category, strftime(f.date_id, '%Y-%m') AS period, sum(f.total_amount) AS rev,
         CAST(sum(f.quantity) AS BIGINT) AS units
  FROM fact_sales f JOIN dim_products p USING (tenant_id, product_id) GROUP BY 1, 2, 3),
p AS (SELECT *, lag(rev) OVER w AS before, lag(period) OVER w AS last FROM m
      WINDOW w AS (PARTITION BY tenant_id, category ORDER BY period)),
l AS (SELECT *, CASE WHEN last IS NULL THEN NULL
                     WHEN strptime(last, '%Y-%m') + INTERVAL 1 MONTH = strptime(period, '%Y-%m') THEN before
                     ELSE 0 END AS prev FROM p)
SELECT tenant_id, category, period, round(rev, 2) AS revenue, units, round(rev - prev, 2) AS change,
       CASE WHEN prev <> 0 THEN CAST(round(CAST((rev - prev) * 100 / abs(prev) AS DECIMAL(38, 6)), 1)
                                 AS DOUBLE) END AS change_pct
FROM l
"""


def region_mismatch(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return reports.region_mismatch(wh.fact_sales, wh.dim_customers)


REGION_MISMATCH_SQL = """
SELECT f.tenant_id, f.region AS sale_region, c.region AS customer_region, count(*) AS sales,
       round(sum(f.total_amount), 2) AS revenue, count(DISTINCT f.customer_id) AS customers
FROM fact_sales f JOIN dim_customers c USING (tenant_id, customer_id)
WHERE f.region <> c.region GROUP BY 1, 2, 3
"""


def repeated_batches(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeated_batches(Warehouse(spark, root).fact_sales)


REPEATED_BATCHES_SQL = """
WITH b AS (SELECT tenant_id, date_id, product_id, customer_id, quantity, unit_price, total_amount, region,
                  loaded_at, count(*) AS n
           FROM fact_sales GROUP BY ALL),
g AS (SELECT tenant_id, date_id, product_id, customer_id, quantity, unit_price, total_amount, region,
             sum(n) - max(n) + 1 AS copies, min(loaded_at) AS fl, max(loaded_at) AS ll
      FROM b GROUP BY ALL HAVING sum(n) - max(n) > 0)
SELECT tenant_id, count(*) AS repeated_lines, CAST(sum(copies - 1) AS BIGINT) AS extra_copies,
       round(sum((copies - 1) * total_amount), 2) AS extra_revenue, min(fl) AS first_loaded,
       max(ll) AS last_loaded
FROM g GROUP BY 1
"""


INACTIVE_ACCOUNTS_SQL = """
WITH u AS (SELECT id, email, TRY_CAST(trim(last_activity_at) AS TIMESTAMPTZ) AS la FROM app_users
           WHERE role = 'client' AND status = 'approved'),
d AS (SELECT id, email, la,
             CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(la)) / 86400000000.0)
                  AS BIGINT) AS idle_days FROM u WHERE la IS NOT NULL)
SELECT id, email, CAST(la AS TIMESTAMP) AS last_activity, idle_days FROM d WHERE idle_days >= 30
"""

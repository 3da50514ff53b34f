import pytest

from tillcast.plans import reports as R

from conftest import assert_matches_sql

CASES = [
    ("kpis", R.kpis, R.KPIS_SQL),
    ("tenant_has_data", R.tenant_has_data, R.TENANT_HAS_DATA_SQL),
    ("sales_daily", R.sales_daily, R.SALES_DAILY_SQL),
    ("sales_weekly", R.sales_weekly, R.SALES_WEEKLY_SQL),
    ("sales_monthly", R.sales_monthly, R.SALES_MONTHLY_SQL),
    ("sales_by_region", R.sales_by_region, R.SALES_BY_REGION_SQL),
    ("sales_by_category", R.sales_by_category, R.SALES_BY_CATEGORY_SQL),
    ("sales_with_dimension", R.sales_with_dimension, R.SALES_WITH_DIMENSION_SQL),
    ("top_products", R.top_products, R.TOP_PRODUCTS_SQL),
    ("customers_with_sales", R.customers_with_sales, R.CUSTOMERS_WITH_SALES_SQL),
    ("customer_value", R.customer_value, R.CUSTOMER_VALUE_SQL),
    ("customer_page", R.customer_page, R.CUSTOMER_PAGE_SQL),
    ("trading_day_average", R.trading_day_average, R.TRADING_DAY_AVERAGE_SQL),
    ("enrich_region", R.enrich_region, R.ENRICH_REGION_SQL),
    ("sales_detail", R.sales_detail, R.SALES_DETAIL_SQL),
    ("date_dimension", R.date_dimension, R.DATE_DIMENSION_SQL),
    ("account_status_counts", R.account_status_counts, R.ACCOUNT_STATUS_COUNTS_SQL),
    ("account_roster", R.account_roster, R.ACCOUNT_ROSTER_SQL),
    ("admin_analytics", R.admin_analytics, R.ADMIN_ANALYTICS_SQL),
    ("list_accounts", R.list_accounts, R.LIST_ACCOUNTS_SQL),
    ("client_dashboard", R.client_dashboard, R.CLIENT_DASHBOARD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_mid, name, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("name,job,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_report_matches_sql_on_odd_rows(spark, data_dir, name, job, sql):
    import os
    odd = os.path.join(data_dir, "odd")
    assert_matches_sql(job(spark, odd), odd, sql)


@pytest.mark.parametrize("name,job,sql", [
    ("category_monthly", R.category_monthly, R.CATEGORY_MONTHLY_SQL),
    ("region_mismatch", R.region_mismatch, R.REGION_MISMATCH_SQL),
    ("repeated_batches", R.repeated_batches, R.REPEATED_BATCHES_SQL),
])
def test_added_reports_match_sql(spark, sf_mid, name, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_inactive_accounts_match_sql(spark, data_dir, folder):
    import os
    root = os.path.join(data_dir, folder)
    assert_matches_sql(R.inactive_accounts(spark, root), root, R.INACTIVE_ACCOUNTS_SQL)

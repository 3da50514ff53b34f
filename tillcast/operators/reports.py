"""Business-intelligence reports over the star schema, for every tenant at once.

Aggregations are written so Spark can combine partially before the shuffle:
facts are reduced to one row per (tenant, group) before any join to a
dimension, and per-tenant rankings use a window with a row limit, which Spark
turns into a per-partition top-k ahead of the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import calendar_columns, monday_week
from tillcast.functions.money import money_round, money_sum

KEY = "tenant_id"


def kpis(facts: DataFrame, tenants: DataFrame) -> DataFrame:
    """Headline figures per tenant; tenants without sales keep a row of zeros and nulls."""
    agg = facts.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
        money_round(F.avg("total_amount")).alias("avg_order_value"),
        F.sum("quantity").alias("total_units_sold"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    return (tenants.join(agg, KEY, "left")
            .select(KEY,
                    F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
                    "total_revenue", "avg_order_value",
                    F.col("total_units_sold").cast("long").alias("total_units_sold"),
                    F.coalesce("unique_customers", F.lit(0)).cast("long").alias("unique_customers"),
                    F.coalesce("unique_products", F.lit(0)).cast("long").alias("unique_products")))


def tenant_has_data(facts: DataFrame, tenants: DataFrame) -> DataFrame:
    """Whether each tenant has sales, with row count and revenue."""
    agg = facts.groupBy(KEY).agg(F.count(F.lit(1)).alias("row_count"),
                                 money_sum("total_amount").alias("revenue"))
    return (tenants.join(agg, KEY, "left")
            .select(KEY, F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                    "revenue", (F.coalesce("row_count", F.lit(0)) > 0).alias("has_data")))


def _period_report(facts: DataFrame, period) -> DataFrame:
    return (facts.groupBy(KEY, period.alias("period"))
            .agg(money_sum("total_amount").alias("revenue"),
                 F.sum("quantity").cast("long").alias("units"))
            .orderBy(KEY, "period"))


def sales_daily(facts: DataFrame) -> DataFrame:
    """Revenue and units per sale date (ISO text), empty days not filled."""
    return _period_report(facts, F.date_format("date_id", "yyyy-MM-dd"))


def sales_weekly(facts: DataFrame) -> DataFrame:
    """Revenue and units per calendar year and Monday-based week, ``YYYY-Www``."""
    d = F.col("date_id")
    return _period_report(facts, F.format_string("%d-W%02d", F.year(d), monday_week(d)))


def sales_monthly(facts: DataFrame) -> DataFrame:
    """Revenue and units per calendar month, ``YYYY-MM``."""
    return _period_report(facts, F.date_format("date_id", "yyyy-MM"))


def sales_by_region(facts: DataFrame) -> DataFrame:
    """Per region text as recorded on the sale, highest revenue first."""
    return (facts.groupBy(KEY, "region")
            .agg(money_sum("total_amount").alias("revenue"),
                 F.sum("quantity").cast("long").alias("units_sold"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.count_distinct("customer_id").alias("customers"))
            .orderBy(KEY, F.desc("revenue"), "region"))


def sales_with_dimension(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Facts with their product's name and category; unknown products are left out."""
    p = products.select(KEY, "product_id", "name", "category")
    return (facts.join(p, [KEY, "product_id"], "inner")
            .select(KEY, "sale_id", "date_id", "product_id", "name", "category",
                    "quantity", "total_amount"))


def _product_totals(facts: DataFrame) -> DataFrame:
    # Reduce facts to one row per product before joining the dimension.
    return facts.groupBy(KEY, "product_id").agg(
        F.sum("total_amount").alias("revenue_exact"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.count(F.lit(1)).alias("order_count"))


def sales_by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per product category, highest revenue first."""
    per_product = _product_totals(facts).join(
        products.select(KEY, "product_id", "category"), [KEY, "product_id"], "inner")
    return (per_product.groupBy(KEY, "category")
            .agg(money_round(F.sum("revenue_exact")).alias("revenue"),
                 F.sum("units_sold").cast("long").alias("units_sold"))
            .orderBy(KEY, F.desc("revenue"), "category"))


def top_products(facts: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Each tenant's best-selling products by exact revenue, ties by product id."""
    if not 1 <= limit <= 50:
        raise ValueError("limit must be between 1 and 50")
    per_product = _product_totals(facts).join(
        products.select(KEY, "product_id", "name", "category"), [KEY, "product_id"], "inner")
    w = Window.partitionBy(KEY).orderBy(F.desc("revenue_exact"), "product_id")
    return (per_product.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= limit)
            .select(KEY, F.col("rank").cast("int"), "product_id", "name", "category",
                    money_round("revenue_exact").alias("revenue"), "units_sold", "order_count"))


def customers_with_sales(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer next to its sales count and revenue (0 and null without sales)."""
    agg = facts.groupBy(KEY, "customer_id").agg(F.count(F.lit(1)).alias("n"),
                                                F.sum("total_amount").alias("rev"))
    return (customers.select(KEY, "customer_id").join(agg, [KEY, "customer_id"], "left")
            .select(KEY, "customer_id", F.coalesce("n", F.lit(0)).cast("long").alias("order_count"),
                    money_round("rev").alias("revenue")))


def customer_value(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Order count and lifetime value per customer, keeping customers who never bought."""
    agg = facts.groupBy(KEY, "customer_id").agg(F.count(F.lit(1)).alias("n"),
                                                F.sum("total_amount").alias("rev"))
    return (customers.select(KEY, "customer_id", "name", "region", "country")
            .join(agg, [KEY, "customer_id"], "left")
            .select(KEY, "customer_id", "name", "region", "country",
                    F.coalesce("n", F.lit(0)).cast("long").alias("order_count"),
                    money_round("rev").alias("lifetime_value")))


def customer_page(facts: DataFrame, customers: DataFrame, page: int = 1,
                  per_page: int = 20) -> DataFrame:
    """One page of customers per tenant by lifetime value, customers without sales last."""
    if page < 1 or not 1 <= per_page <= 100:
        raise ValueError("page must be >= 1 and per_page between 1 and 100")
    lo, hi = (page - 1) * per_page, page * per_page
    w = Window.partitionBy(KEY).orderBy(F.desc_nulls_last("lifetime_value"), "customer_id")
    return (customer_value(facts, customers)
            .withColumn("position", F.row_number().over(w))
            .where((F.col("position") <= hi) & (F.col("position") > lo))
            .select(KEY, F.col("position").cast("int"), "customer_id", "name", "region",
                    "country", "order_count", "lifetime_value"))


def trading_day_average(facts: DataFrame) -> DataFrame:
    """Revenue per day with at least one sale."""
    agg = facts.groupBy(KEY).agg(F.sum("total_amount").alias("rev"),
                                 F.count_distinct("date_id").alias("trading_days"))
    return agg.select(KEY, "trading_days",
                      money_round(F.col("rev") / F.col("trading_days")).alias("avg_daily_revenue"))


def enrich_region(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach the customer's region to each sale, ``Unknown`` when the customer is missing."""
    c = customers.select(KEY, "customer_id", F.col("region").alias("customer_region"))
    return (facts.select(KEY, "sale_id", "customer_id", F.col("region").alias("fact_region"))
            .join(c, [KEY, "customer_id"], "left")
            .select(KEY, "sale_id", "customer_id", "fact_region",
                    F.coalesce("customer_region", F.lit("Unknown")).alias("customer_region")))


def sales_detail(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each sale with product name, category, customer name and the customer's region."""
    p = products.select(KEY, "product_id", F.col("name").alias("product"), "category")
    c = customers.select(KEY, "customer_id", F.col("name").alias("customer"),
                         F.col("region").alias("cust_region"))
    return (facts.join(p, [KEY, "product_id"], "inner")
            .join(c, [KEY, "customer_id"], "inner")
            .select(KEY, "sale_id", "date_id", "product", "category", "customer",
                    F.col("cust_region").alias("region"), "quantity", "unit_price",
                    "total_amount"))


def date_dimension(facts: DataFrame) -> DataFrame:
    """One calendar row per tenant and observed sale date."""
    d = facts.select(KEY, "date_id").distinct()
    return d.select(KEY, "date_id", *calendar_columns(F.col("date_id")))


def category_monthly(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per tenant, product category and month with the change from the previous month.

    Facts are reduced to (tenant, product, month) before the product join; the
    month-over-month window runs per (tenant, category) over at most one row per month.
    """
    per = (facts.groupBy(KEY, "product_id", F.date_format("date_id", "yyyy-MM").alias("period"))
           .agg(F.sum("total_amount").alias("rev"), F.sum("quantity").alias("units")))
    j = per.join(products.select(KEY, "product_id", "category"), [KEY, "product_id"], "inner")
    m = j.groupBy(KEY, "category", "period").agg(F.sum("rev").alias("rev"),
                                                 F.sum("units").cast("long").alias("units"))
    w = Window.partitionBy(KEY, "category").orderBy("period")
    # A month without sales counts as 0; before a category's first month nothing is known.
    month = F.to_date("period", "yyyy-MM")
    adjacent = F.add_months(F.lag(month).over(w), 1) == month
    prev = F.when(adjacent, F.lag("rev").over(w)).when(~adjacent, F.lit(0))
    return m.select(KEY, "category", "period", money_round("rev").alias("revenue"), "units",
                    money_round(F.col("rev") - prev).alias("change"),
                    F.when(prev != 0, F.round((F.col("rev") - prev) / F.abs(prev) * 100, 1)
                           .cast("double")).alias("change_pct"))


def region_mismatch(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales whose recorded region differs from the customer's stored region, per pair.

    The region report groups by the sale's region while exports use the customer's;
    this shows where the two disagree (text compared exactly).
    """
    agg = facts.groupBy(KEY, "customer_id", F.col("region").alias("sale_region")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"))
    c = customers.select(KEY, "customer_id", F.col("region").alias("customer_region"))
    j = agg.join(c, [KEY, "customer_id"], "inner").where(
        F.col("sale_region") != F.col("customer_region"))
    return (j.groupBy(KEY, "sale_region", "customer_region")
            .agg(F.sum("n").cast("long").alias("sales"), money_round(F.sum("rev")).alias("revenue"),
                 F.count(F.lit(1)).alias("customers")))


CONTENT = ["date_id", "product_id", "customer_id", "quantity", "unit_price", "total_amount",
           "region"]


def repeated_batches(facts: DataFrame) -> DataFrame:
    """Stored sale lines whose content came with more than one load.

    A re-uploaded batch is stored again with new sale ids; per tenant this counts the extra
    copies and the revenue they add.  Equal lines of one load are separate sales, so of each
    content the load with most of them counts as true and the others as copies.
    """
    loads = facts.groupBy(KEY, *CONTENT, "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    g = loads.groupBy(KEY, *CONTENT).agg((F.sum("n") - F.max("n") + 1).alias("copies"),
                                         F.min("loaded_at").alias("first_loaded"),
                                         F.max("loaded_at").alias("last_loaded"))
    rep = g.where(F.col("copies") > 1)
    return rep.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("repeated_lines"),
        F.sum(F.col("copies") - 1).cast("long").alias("extra_copies"),
        money_round(F.sum((F.col("copies") - 1) * F.col("total_amount"))).alias("extra_revenue"),
        F.min("first_loaded").alias("first_loaded"), F.max("last_loaded").alias("last_loaded"))

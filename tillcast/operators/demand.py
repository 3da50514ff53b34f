"""What customers buy: how demand reacts to price, what sells together, what sells next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.reports import KEY

PRODUCT = [KEY, "product_id"]


def price_elasticity(facts: DataFrame) -> DataFrame:
    """Percent change of units for one percent more price, from each tenant's own sales.

    Units and average price of a product by month are compared with the product's other
    months, on a logarithmic scale, so neither price level nor popularity matters.
    Products that always cost the same tell nothing.  Without any other product the
    elasticity is null.
    """
    monthly = (facts.where((F.col("quantity") > 0) & (F.col("total_amount") > 0))
               .groupBy(*PRODUCT, F.trunc("date_id", "month").alias("month"))
               .agg(F.sum("quantity").alias("units"), F.sum("total_amount").alias("total")))
    # Rounded half up in whole ten-thousandths: a decimal quotient would be rounded twice.
    price = F.expr("(total * 20000 + units) div (2 * units)") / 10000
    observed = monthly.select(*PRODUCT, F.log("units").alias("q"), price.alias("price")).where("price > 0")
    x = F.log("price")
    by_product = observed.groupBy(*PRODUCT).agg(
        F.count("*").alias("n"), F.covar_pop(x, "q").alias("xq"), F.var_pop(x).alias("xx"),
        (F.min("price") < F.max("price")).alias("varies")).where("varies")
    by_tenant = by_product.groupBy(KEY).agg(
        F.try_divide(F.sum(F.col("xq") * F.col("n")), F.sum(F.col("xx") * F.col("n"))).alias("elasticity"),
        F.count("*").alias("products"), F.sum("n").alias("observations"))
    return facts.select(KEY).distinct().join(by_tenant, KEY, "left").na.fill(0, ["products", "observations"])


def bought_together(facts: DataFrame) -> DataFrame:
    """Pairs of products in the same basket, and how much more often than by chance.

    A basket is what one known customer bought on one day.  ``lift`` is 1 for products that
    meet as often as if customers chose each on its own.
    """
    baskets = (facts.where((F.col("quantity") > 0) & (F.col("customer_id") != "CUST_DEFAULT"))
               .groupBy(KEY, "customer_id", "date_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")))
    counts = baskets.select(KEY, F.explode("products").alias("product_id")).groupBy(*PRODUCT).agg(F.count("*").alias("n"))
    first = baskets.where(F.size("products") > 1).select(KEY, "products", F.posexplode("products").alias("at", "product_a"))
    pairs = (first.select(KEY, "product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
             .groupBy(KEY, "product_a", "product_b").agg(F.count("*").alias("baskets")))

    def of(side: str) -> DataFrame:
        return counts.select(KEY, F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}"))

    return (pairs.join(of("a"), [KEY, "product_a"]).join(of("b"), [KEY, "product_b"])
            .join(baskets.groupBy(KEY).agg(F.count("*").alias("n")), KEY)
            .select(KEY, "product_a", "product_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * F.col("n") / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
                    .alias("lift")))


def product_demand(facts: DataFrame, days: int = 28) -> DataFrame:
    """Units of each product in the next ``days``, and the same forecast made ``days`` earlier.

    The forecast is the mean of the last period, the last two and the last six, each scaled
    to one period and at least 0: recent sales count most, and a quiet month does not make a
    product disappear.  Periods before the tenant's first sale do not count.
    """
    span = facts.groupBy(KEY).agg(F.min("date_id").alias("first"), F.max("date_id").alias("last"))
    daily = facts.groupBy(*PRODUCT, "date_id").agg(F.sum("quantity").alias("units")).join(span, KEY)
    # Period 0 is the latest one.
    period = F.floor(F.datediff("last", "date_id") / days)
    known = F.floor(F.datediff("last", "first") / days) + 1
    recent = daily.groupBy(*PRODUCT).agg(
        F.first(known).alias("known"), *[F.sum(F.when(period == k, F.col("units")).otherwise(0)).alias(f"p{k}") for k in range(7)])

    def expected(skip: int) -> F.Column:
        def mean(n: int) -> F.Column:
            periods = F.greatest(F.lit(1), F.least(F.lit(n), F.col("known") - skip))
            return F.greatest(F.lit(0), sum(F.col(f"p{k + skip}") for k in range(n))) / periods
        return (mean(1) + mean(2) + mean(6)) / 3

    return recent.select(*PRODUCT, F.greatest(F.lit(0), F.col("p0")).cast("long").alias("test_actual"),
                         expected(1).alias("test_forecast"), expected(0).alias("forecast"))

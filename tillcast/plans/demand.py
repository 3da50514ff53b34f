"""Jobs on demand: reaction to prices, products bought together, units of the next weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import demand
from tillcast.sources.warehouse import Warehouse


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return demand.price_elasticity(Warehouse(spark, root).fact_sales)


PRICE_ELASTICITY_SQL = """
WITH m AS (SELECT tenant_id, product_id, date_trunc('month', date_id) AS month, sum(quantity) AS units,
                  CAST(sum(total_amount) * 10000 AS HUGEINT) AS total
           FROM fact_sales WHERE quantity > 0 AND total_amount > 0 GROUP BY 1, 2, 3),
o AS (SELECT tenant_id, product_id, ln(units) AS q, (2 * total + units) // (2 * units) AS price FROM m),
v AS (SELECT * FROM o WHERE price > 0 WINDOW w AS (PARTITION BY tenant_id, product_id)
      QUALIFY min(price) OVER w < max(price) OVER w),
d AS (SELECT tenant_id, product_id, ln(price) - avg(ln(price)) OVER w AS x, q - avg(q) OVER w AS q FROM v
      WINDOW w AS (PARTITION BY tenant_id, product_id)),
e AS (SELECT tenant_id, sum(x * q) / sum(x * x) AS elasticity, count(DISTINCT product_id) AS products,
             count(*) AS observations FROM d GROUP BY 1)
SELECT tenant_id, elasticity, coalesce(products, 0) AS products, coalesce(observations, 0) AS observations
FROM (SELECT DISTINCT tenant_id FROM fact_sales) LEFT JOIN e USING (tenant_id)
"""


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return demand.bought_together(Warehouse(spark, root).fact_sales)


BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT tenant_id, customer_id, date_id, product_id FROM fact_sales
           WHERE quantity > 0 AND customer_id <> 'CUST_DEFAULT'),
n AS (SELECT tenant_id, count(DISTINCT (customer_id, date_id)) AS n FROM i GROUP BY 1),
c AS (SELECT tenant_id, product_id, count(*) AS baskets FROM i GROUP BY 1, 2),
p AS (SELECT a.tenant_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
      FROM i a JOIN i b USING (tenant_id, customer_id, date_id) WHERE a.product_id < b.product_id GROUP BY 1, 2, 3)
SELECT tenant_id, product_a, product_b, p.baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       p.baskets * CAST(n AS DOUBLE) / (a.baskets * b.baskets) AS lift
FROM p JOIN n USING (tenant_id) JOIN c a USING (tenant_id) JOIN c b USING (tenant_id)
WHERE a.product_id = product_a AND b.product_id = product_b
"""


def product_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.product_demand(Warehouse(spark, root).fact_sales)

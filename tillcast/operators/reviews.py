"""Looking back: how forecasts held, what events did, which customers stayed, which sales dangle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.reports import KEY


def stored_run_accuracy(runs: DataFrame, values: DataFrame, series: DataFrame) -> DataFrame:
    """Realised error and bias of every stored run, over the forecast days known by now."""
    days = (values.dropDuplicates(["run_id", "ds"]).join(runs.select(F.col("id").alias("run_id"), KEY), "run_id")
            .join(series, [KEY, "ds"]).withColumn("error", F.col("yhat") - F.col("y")))
    scored = days.groupBy("run_id").agg(
        F.count("*").alias("days_scored"), F.sum("yhat").alias("forecast"), F.sum("y").alias("actual"),
        F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias"))
    return runs.select(F.col("id").alias("run_id"), KEY, "algorithm").join(scored, "run_id", "left").select(
        "run_id", KEY, "algorithm", F.coalesce("days_scored", F.lit(0).cast("long")).alias("days_scored"),
        "forecast", "actual", "mae", "bias")


def outdated_forecasts(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """Sales that a tenant's latest stored forecast does not know: newer ones, and late corrections.

    A sale without a loading time counts as known if its date was part of the training.
    """
    latest = runs.groupBy(KEY).agg(F.max(F.struct("id", "created_at", "training_end")).alias("run"))
    new = F.coalesce(F.col("date_id") > F.col("run.training_end"), F.lit(True))
    late = ~new & F.coalesce(F.col("loaded_at") > F.col("run.created_at"), F.lit(False))
    sums = facts.join(latest, KEY, "left").groupBy(KEY).agg(*[
        column for name, part in (("new", new), ("late", late), ("known", ~new & ~late))
        for column in (F.count_if(part).alias(f"{name}_sales"),
                       F.sum(F.when(part, F.col("total_amount"))).alias(f"{name}_revenue"))])
    return latest.join(sums, KEY, "full").select(
        KEY, F.col("run.id").alias("run_id"), "run.created_at", "run.training_end",
        *[F.coalesce(c, F.lit(0)).cast("long" if c.endswith("sales") else "decimal(28,4)").alias(c)
          for c in ("new_sales", "new_revenue", "late_sales", "late_revenue", "known_revenue")])


def event_impact(events: DataFrame, series: DataFrame) -> DataFrame:
    """Revenue on days with events against the same weekdays of the four weeks around them.

    Days on which the tenant has any such event do not serve for comparison.
    """
    known = events.where(F.col("type").isin("holiday", "promotion", "disruption")).select(
        KEY, "type", "date").distinct()
    at = known.join(series.select(KEY, F.col("ds").alias("date"), F.col("y").alias("actual")), [KEY, "date"])
    weeks = F.array(*[F.lit(7 * k) for k in range(-4, 5) if k])
    plain_days = series.join(known.select(KEY, F.col("date").alias("ds")).distinct(), [KEY, "ds"], "left_anti")
    around = (at.select(KEY, "date", F.explode(weeks).alias("shift")).distinct()
              .select(KEY, "date", F.date_add("date", F.col("shift")).alias("ds"))
              .join(plain_days, [KEY, "ds"])
              .groupBy(KEY, "date").agg(F.count("*").cast("int").alias("compared_days"), F.avg("y").alias("expected")))
    effect = F.when(F.col("expected") > 0, 100 * F.try_divide(F.col("actual") - F.col("expected"), F.col("expected")))
    return at.join(around, [KEY, "date"], "left").select(
        KEY, "type", "date", "actual", F.coalesce("compared_days", F.lit(0)).alias("compared_days"), "expected",
        effect.alias("effect_pct"))


def customer_cohorts(facts: DataFrame) -> DataFrame:
    """Customers by month of first purchase, and how many buy again in each later month.

    Every month up to the tenant's last one with a purchase has a row.  Returns and the
    stand-in for unknown customers do not count.
    """
    month = F.trunc("date_id", "month")
    bought = (facts.where((F.col("total_amount") > 0) & (F.col("customer_id") != "CUST_DEFAULT"))
              .groupBy(KEY, "customer_id", month.alias("month")).agg(F.sum("total_amount").alias("revenue")))
    first = bought.groupBy(KEY, "customer_id").agg(F.min("month").alias("cohort"))
    active = bought.join(first, [KEY, "customer_id"]).groupBy(KEY, "cohort", "month").agg(
        F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    last = bought.groupBy(KEY).agg(F.max("month").alias("last"))
    months = (first.groupBy(KEY, "cohort").agg(F.count("*").alias("customers")).join(last, KEY)
              .select(KEY, "cohort", "customers",
                      F.explode(F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("month")))
    return months.join(active, [KEY, "cohort", "month"], "left").select(
        KEY, "cohort", "month", "customers", F.coalesce("active", F.lit(0).cast("long")).alias("active"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,4)").alias("revenue"))


def dangling_sales(facts: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales that name a product or customer the warehouse lacks, with the missing links."""
    checked = facts
    for link, stored in (("product", products), ("customer", customers)):
        key = f"{link}_id"
        # The few missing ids are found first, so the sales are joined to a short list.
        missing = (facts.select(KEY, key).distinct().join(stored.select(KEY, key), [KEY, key], "left_anti")
                   .withColumn(f"no_{link}", F.lit(True)))
        checked = checked.join(missing, [KEY, key], "left")
    return checked.where("no_product or no_customer")


def sales_integrity(dangling: DataFrame) -> DataFrame:
    """Missing products and customers with the sales and revenue that name them."""
    links = F.array_compact(F.array(*[
        F.when(F.col(f"no_{link}"), F.struct(F.lit(link).alias("link"), F.col(f"{link}_id").alias("missing_id")))
        for link in ("product", "customer")]))
    return dangling.withColumn("broken", F.explode(links)).groupBy(KEY, "broken.link", "broken.missing_id").agg(
        F.count("*").alias("sales"), F.sum("total_amount").cast("decimal(28,4)").alias("revenue"),
        F.min("date_id").alias("first_date"), F.max("date_id").alias("last_date"))

"""Small hand-worked cases of stored tables, bands and reports."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillcast.operators import reports
from tillcast.plans import store
from tillcast.sources.warehouse import read_table, write_table

FACTS = ("sale_id string, tenant_id string, date_id date, product_id string, customer_id string, quantity long, "
         "unit_price decimal(18,4), total_amount decimal(18,4), region string, loaded_at timestamp")


def sale(i, day, amount, loaded=None, product="p"):
    return (f"s{i}", "t", dt.date.fromisoformat(day), product, "c", 1, Decimal(amount), Decimal(amount), "North", loaded)


@pytest.mark.parametrize("form", ["{}", "file://{}"])
def test_a_second_load_adds_nothing(spark, sf_small, tmp_path, form):
    target = form.format(tmp_path)
    added = []
    for _ in range(2):
        out = store.load_seed(spark, sf_small, warehouse=target)
        added.append(out.agg(*[F.sum(c) for c in out.columns if c != "tenant_id"]).first())
    assert sum(added[0]) > 0 and sum(added[1]) == 0


def test_rows_written_beside_a_delivered_table_are_read_with_it(spark, tmp_path):
    rows = [sale(1, "2024-01-01", "5"), sale(2, "2024-01-02", "6")]
    spark.createDataFrame(rows[:1], FACTS).write.parquet(f"{tmp_path}/fact_sales.parquet")
    new = spark.createDataFrame(rows[1:], FACTS)
    write_table(new, str(tmp_path), "fact_sales")
    assert {r["sale_id"] for r in read_table(spark, str(tmp_path), "fact_sales").collect()} == {"s1", "s2"}
    with pytest.raises(ValueError, match="delivered"):
        write_table(new, str(tmp_path), "fact_sales", mode="overwrite")
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "dim_products")


def test_equal_sales_of_one_load_are_no_repeated_batch(spark):
    first, later = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    once = [sale(1, "2024-01-01", "5", first), sale(2, "2024-01-01", "5", first)]
    assert reports.repeated_batches(spark.createDataFrame(once, FACTS)).collect() == []
    again = once + [sale(3, "2024-01-01", "5", later), sale(4, "2024-01-01", "5", later)]
    (row,) = reports.repeated_batches(spark.createDataFrame(again, FACTS)).collect()
    assert (row["repeated_lines"], row["extra_copies"], float(row["extra_revenue"])) == (1, 2, 10.0)


def test_change_is_against_the_month_before(spark):
    facts = spark.createDataFrame([sale(1, "2024-01-05", "10"), sale(2, "2024-02-05", "15"),
                                   sale(3, "2024-05-05", "7")], FACTS)
    products = spark.createDataFrame([("t", "p", "Food")], "tenant_id string, product_id string, category string")
    out = reports.category_monthly(facts, products).orderBy("period").collect()
    assert [(r["change"] and float(r["change"]), r["change_pct"]) for r in out] == [(None, None), (5.0, 50.0), (7.0, None)]

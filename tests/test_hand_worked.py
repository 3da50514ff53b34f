"""Registered jobs over one small made-up warehouse, against results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tillcast.plans import landing, runs, store
from tillcast.session import new_run_dir
from tillcast.sources.warehouse import SCHEMAS, write_table

DAY = dt.date(2024, 1, 1)
AT = dt.datetime(2024, 2, 1)
FILES = [
    (1, "t", "upload", "a.csv", 9, AT, [" Order Date ", "Product ID", "QTY", "Quantity", "Unit Price"]),
    (2, "t", "upload", "b.csv", 9, AT, ["date", "product_id", "sales", "Revenue"]),
    (3, "t", "upload", "no date.csv", 9, AT, ["day", "amount"]),
    (4, "t", "adhoc", "c.csv", 9, AT, [" My  Date", "Amount"]),
    (5, "t", "upload", "clash.csv", 9, AT, ["Date", "date ", "amount"]),
    (6, "u", "seed_products", "p.csv", 9, AT, ["product_id", " Name "])]
ROWS = [
    (1, 1, ["2024-01-05", "p1", "9", "2", "1.5"]), (1, 1, ["2024-01-05", "p1", "9", "2", "1.5"]),
    (1, 2, ["TBD", "p2", "9", "$3", "1"]), (1, 3, ["1/6/2024", "p3", "9", "-1", "4"]),
    (2, 1, ["2024-01-07T10:00:00Z", "p3", "5", "7"]), (2, 2, ["2024-01-08", " NA ", "5", "NaN"]), (2, 3, ["2024-01-08", "p4"]),
    (3, 1, ["2024-01-01", "8"]), (4, 1, ["x", "N/A", "extra"]), (5, 1, ["2024-01-01", "2024-01-01", "1"]), (6, 1, ["p1", " Pen "])]


@pytest.fixture(scope="module")
def root(spark):
    run = new_run_dir(spark, "by-hand")
    sales = [(f"s{i}", "t", DAY + dt.timedelta(i), "p1", "c1", 1, None, Decimal(900 if i == 6 else 10 + i % 3), "r", None)
             for i in range(12)] + [("s0", "short", DAY, "p1", "c1", 1, None, Decimal(5), "r", None)]
    tables = {
        "upload_files": FILES, "upload_rows": ROWS, "fact_sales": sales, "forecast_events": [], "dim_customers": [],
        "dim_products": [("p1", "t", "Pen", "x", None, None), ("p3", "u", "other tenant", "x", None, None)]}
    for name, rows in tables.items():
        write_table(spark.createDataFrame(rows, SCHEMAS[name]), run, name)
    # Runs stored before the last three columns existed.
    old = [(1, "t", "Prophet", 30, 1.0, None, None, None, None, None)]
    kept = SCHEMAS["forecast_runs"].split(", weights_json")[0]
    spark.createDataFrame(old, kept).write.parquet(f"{run}/forecast_runs")
    return run


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dates(spark, root):
    day = lambda n: dt.date(2024, 1, n)
    assert rows_of(landing.resolve_date(spark, root)) == rows_of(spark.createDataFrame([
        (1, 1, "order_date", day(5)), (1, 3, "order_date", day(6)), (2, 1, "date", day(7)), (2, 2, "date", day(8)),
        (2, 3, "date", day(8)), (5, 1, "date", day(1))], "a long, b long, c string, d date"))


def test_revenue(spark, root):
    assert rows_of(landing.resolve_revenue(spark, root)) == [
        (1, 1, "quantity*unit_price", 3.0), (1, 2, "quantity*unit_price", 0.0), (1, 3, "quantity*unit_price", -4.0),
        (2, 1, "revenue", 7.0), (2, 2, "revenue", 0.0), (2, 3, "revenue", 0.0), (3, 1, "amount", 8.0), (5, 1, "amount", 1.0)]


def test_records(spark, root):
    found = landing.read_upload_csv(spark, root)
    assert {r["upload_id"] for r in found.collect()} == {1, 2, 3, 4}
    assert rows_of(found.where("upload_id = 4")) == [(4, 1, 1, "my  date", "x"), (4, 1, 2, "amount", None)]
    assert rows_of(found.where("upload_id = 2 and line_no = 3")) == [
        (2, 3, 1, "date", "2024-01-08"), (2, 3, 2, "product_id", "p4"), (2, 3, 3, "sales", None), (2, 3, 4, "revenue", None)]
    assert rows_of(landing.read_seed_csv(spark, root)) == [
        ("u", "seed_products", 6, 1, "name", " Pen "), ("u", "seed_products", 6, 1, "product_id", "p1")]


def test_new_products(spark, root):
    found = landing.new_rows(spark, root).select("tenant_id", "product_id", "first_upload_id")
    # " NA " is a text of its own: only the bare token stands for a missing cell.
    assert {r for r in rows_of(found) if r[1].startswith("p")} == {("t", "p3", 1), ("t", "p4", 2)}


def test_old_runs_have_the_later_columns(spark, root):
    row, = runs.warehouse_tables(spark, root).collect()
    assert row["id"] == 1 and row["weights"] is row["error_msg"] is row["data_quality_score"] is None


def test_anomalies_are_stored_once(spark, root):
    target = new_run_dir(spark, "by-hand")
    assert rows_of(store.anomaly_run(spark, root, target)) == [("short", "insufficient_data", 0, 0), ("t", "ok", 1, 1)]
    assert rows_of(store.anomaly_run(spark, root, target)) == [("short", "insufficient_data", 0, 0), ("t", "ok", 1, 0)]
    event, = store.stored(spark, root, target, "forecast_events").collect()
    assert (event["tenant_id"], event["date"], event["type"]) == ("t", DAY + dt.timedelta(6), "anomaly")

import glob
import os

import pytest
from pyspark.sql import functions as F

from tillcast.plans import store
from tillcast.session import new_run_dir
from tillcast.sources.warehouse import SCHEMAS, read_table, write_table


def _table(spark, root, wh, name):
    return store.stored(spark, root, wh, name)


@pytest.fixture()
def warehouse(spark, sf_small):
    return store.working_copy(spark, sf_small, ["dim_products", "dim_customers", "fact_sales",
                                                "forecast_runs", "forecast_values",
                                                "forecast_events"])


def _total(df, col):
    return sum(r[col] for r in df.collect())


def test_insert_new_replay_adds_nothing(spark, sf_small, warehouse):
    first = store.insert_new(spark, sf_small, warehouse).collect()
    assert all(r.candidates == r.added + r.unchanged for r in first)
    second = store.insert_new(spark, sf_small, warehouse)
    assert _total(second, "added") == 0


def test_load_seed_replay_adds_nothing(spark, sf_small, warehouse):
    before = _table(spark, sf_small, warehouse, "fact_sales").count()
    first = store.load_seed(spark, sf_small, warehouse)
    added = _total(first, "sales_added")
    assert _table(spark, sf_small, warehouse, "fact_sales").count() == before + added
    again = store.load_seed(spark, sf_small, warehouse).collect()
    assert sum(r.products_added + r.customers_added + r.sales_added + r.dates_added
               for r in again) == 0


def test_load_upload_replay_and_isolation(spark, sf_mid):
    wh = store.working_copy(spark, sf_mid, ["dim_products", "dim_customers", "fact_sales"])
    first = store.load_upload(spark, sf_mid, wh).collect()
    assert {r.status for r in first} <= {"loaded", "rejected"}
    assert all(r.reason is None for r in first if r.status == "loaded")
    assert all(r.sales_added == 0 for r in first if r.status == "rejected")
    again = store.load_upload(spark, sf_mid, wh).collect()
    assert sum(r.sales_added + r.products_added + r.customers_added for r in again) == 0
    facts = _table(spark, sf_mid, wh, "fact_sales")
    assert facts.count() == facts.select("tenant_id", "sale_id").distinct().count()


def test_reload_is_idempotent(spark, sf_small):
    target = new_run_dir(spark, "reload-test")
    a = sorted(tuple(r) for r in store.reload_warehouse(spark, sf_small, target).collect())
    b = sorted(tuple(r) for r in store.reload_warehouse(spark, sf_small, target).collect())
    assert a == b and a


def test_save_anomalies_twice(spark, sf_small, warehouse):
    first = store.save_anomalies(spark, sf_small, warehouse).count()
    assert first >= 0
    assert store.save_anomalies(spark, sf_small, warehouse).count() == 0
    ev = _table(spark, sf_small, warehouse, "forecast_events").where(F.col("type") == "anomaly")
    assert ev.count() == ev.select("tenant_id", "date").distinct().count()


def test_save_forecast_marks_complete_runs(spark, sf_small, warehouse):
    out = store.save_forecast(spark, sf_small, warehouse).collect()
    vals = read_table(spark, sf_small, "forecast_values").dropDuplicates(["run_id", "ds"])
    want = {r.run_id: r["count"] for r in vals.groupBy("run_id").count().collect()}
    for r in out:
        assert r.values_written == want[r.old_run_id]
        assert r.new_run_id > r.old_run_id


def test_client_forecast_runs(spark, sf_small, warehouse):
    runs = store.client_forecast(spark, sf_small, warehouse).collect()
    assert runs
    import json
    for r in runs:
        assert r.values_written == 30
        if r.weights_json:
            assert abs(sum(json.loads(r.weights_json).values()) - 1) < 0.001 + 1e-9
    vals = _table(spark, sf_small, warehouse, "forecast_values")
    bad = vals.where((F.col("yhat_lower") > F.col("yhat")) | (F.col("yhat") > F.col("yhat_upper"))
                     | (F.col("yhat") < 0))
    ids = [r.id for r in runs]
    assert bad.where(F.col("run_id").isin(ids)).count() == 0


def test_export_sales_files(spark, sf_small):
    out = new_run_dir(spark, "export-test")
    rows = store.export_sales(spark, sf_small, out)
    n = rows.count()
    files = glob.glob(os.path.join(out, "tenant_id=*", "*.csv"))
    assert files and n > 0
    with open(sorted(files)[0], encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header.startswith("sale_id,date_id,product")


@pytest.mark.parametrize("name", ["export_sales", "export_forecast"])
def test_exports_match_sql(spark, sf_mid, name):
    from conftest import assert_matches_sql
    assert_matches_sql(getattr(store, name)(spark, sf_mid), sf_mid,
                       getattr(store, name.upper() + "_SQL"))


def test_exported_texts_read_back(spark):
    texts = ["two\nlines", "two\r\nlines", "old\rlines", 'say "hi"', "back\\slash", "end\\", "", None, " padded ", '"', "a,b", "é\u2028x", "#1"]
    root = new_run_dir(spark, "export-test")
    products = [(f"p{i}", "t", t, "x", None, None) for i, t in enumerate(texts)]
    sales = [(f"s{i}", "t", None, f"p{i}", "c", i, None, None, "r", None) for i in range(len(texts))]
    for name, rows in (("dim_products", products), ("dim_customers", [("c", "t", "n", None, "", None, None)]), ("fact_sales", sales)):
        write_table(spark.createDataFrame(rows, SCHEMAS[name]), root, name)
    out = {r["quantity"]: r for r in store.export_sales(spark, root).collect()}
    assert [out[i]["product"] for i in range(len(out))] == texts
    assert {r["region"] for r in out.values()} == {""}


def _products(spark, tenants):
    rows = spark.range(tenants).select(F.format_string("t%03d", "id").alias("tenant_id"), F.lit("p").alias("product_id"))
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c)
                         for c, t in (f.split(" ", 1) for f in SCHEMAS["dim_products"].split(", "))])


def test_folders_do_not_grow_with_tenants(spark, tmp_path):
    write_table(_products(spark, 100), str(tmp_path), "dim_products")
    assert len(glob.glob(f"{tmp_path}/dim_products/*=*")) <= 16
    stored = read_table(spark, str(tmp_path), "dim_products")
    assert stored.select("tenant_id").distinct().count() == stored.count() == 100


def test_a_folder_for_each_tenant_is_kept_by_later_rows(spark, tmp_path):
    _products(spark, 3).write.partitionBy("tenant_id").parquet(f"{tmp_path}/dim_products")
    write_table(_products(spark, 5), str(tmp_path), "dim_products")
    assert read_table(spark, str(tmp_path), "dim_products").count() == 8


def test_insights_score_tenants_once(spark, sf_small):
    plan = store.insights(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "total_amount" in line for line in plan.splitlines()) == 1


def test_client_insights_search_for_anomalies_once(spark, sf_small):
    out = store.client_insights(spark, sf_small)
    # What is left to compute reads the stored anomalies: no series is compared with its median again.
    assert "median" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert out.count() > 0

"""Jobs that write: warehouse loads, anomaly events, forecast runs and exports.

Every writing job takes the folder it reads (``root``) and an optional
``warehouse`` folder to write.  Pass ``warehouse=root`` to load in place.  A
different ``warehouse`` is layered over ``root``: stored tables are read as the
union of both folders and new rows are appended to ``warehouse`` only, so a
read-only source stays untouched and nothing is copied.  Without a
``warehouse`` a fresh folder under the shared scratch folder
(``spark.checkpoint.dir``) is used.  Rows to append are always materialised
(checkpointed) before the append, so reading and writing the same table never
interleave, and reports are computed from those materialised rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.money import money_round, money_sum
from tillcast.operators import anomalies as A
from tillcast.operators import cleaning as C
from tillcast.operators import insights as I
from tillcast.operators import quality as Q
from tillcast.operators import reports as R
from tillcast.operators import runs as RU
from tillcast.operators import scenarios as SC
from tillcast.operators import series as S
from tillcast.operators.forecast.ensemble import empty_forecast, forecast_ensemble
from tillcast.session import new_run_dir, reliable, spread_by
from tillcast.sources.raw_files import landing_from_raw
from tillcast.sources.warehouse import SCHEMAS, Warehouse, find_table, read_table, write_by_tenant, write_table




def working_copy(spark: SparkSession, root: str, tables, warehouse: str | None = None) -> str:
    """The folder to write: ``warehouse`` as given, or a fresh folder layered over root.

    A fresh folder starts empty; ``stored`` reads root's rows plus whatever has been
    appended here (``tables`` names what the job will append).
    """
    del tables
    return warehouse if warehouse is not None else new_run_dir(spark, "warehouse")


def stored(spark: SparkSession, root: str, target: str, name: str) -> DataFrame:
    """A table as stored: root's rows plus those appended to a layered target folder."""
    base = read_table(spark, root, name)
    if target.rstrip("/") == root.rstrip("/"):
        return base
    extra = find_table(spark, target, name)
    return base if extra is None else base.unionByName(extra)


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


# ---------------------------------------------------------------- seed loads

def insert_new(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append seed products whose key is not stored yet; per-tenant candidate counts."""
    src = Warehouse(spark, root)
    target = working_copy(spark, root, ["dim_products"], warehouse)
    cands = reliable(C.clean_products(src.upload_files, src.upload_rows))
    keys = stored(spark, root, target, "dim_products").select("tenant_id", "product_id")
    new = reliable(cands.join(keys, ["tenant_id", "product_id"], "left_anti"))
    write_table(new.withColumn("created_at", F.current_timestamp()), target, "dim_products")
    tenants = (src.upload_files.where(F.col("source") == "seed_products")
               .select("tenant_id").distinct())
    c = cands.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("candidates"))
    a = new.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("added"))
    zero = F.lit(0).cast("long")
    return (tenants.join(c, "tenant_id", "left").join(a, "tenant_id", "left")
            .select("tenant_id", F.coalesce("candidates", zero).alias("candidates"),
                    F.coalesce("added", zero).alias("added"),
                    (F.coalesce("candidates", zero) - F.coalesce("added", zero)).alias("unchanged")))


def _seed_results(src: Warehouse, products: DataFrame, customers: DataFrame):
    files, rows = src.upload_files, src.upload_rows
    prods = reliable(C.clean_products(files, rows))
    custs = reliable(C.clean_customers(files, rows))
    checked = reliable(C.clean_sales(files, rows, C.known_products(prods, products),
                                     C.known_customers(custs, customers)))
    return prods, custs, checked


def load_seed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load seed products, customers and sales, adding only keys not yet stored."""
    src = Warehouse(spark, root)
    target = working_copy(spark, root, ["dim_products", "dim_customers", "fact_sales"], warehouse)
    st_p = stored(spark, root, target, "dim_products")
    st_c = stored(spark, root, target, "dim_customers")
    st_f = stored(spark, root, target, "fact_sales")
    prods, custs, checked = _seed_results(src, st_p, st_c)
    new_p = reliable(prods.join(st_p.select("tenant_id", "product_id"),
                                ["tenant_id", "product_id"], "left_anti"))
    new_c = reliable(custs.join(st_c.select("tenant_id", "customer_id"),
                                ["tenant_id", "customer_id"], "left_anti"))
    accepted = checked.where(F.col("status") == "accepted")
    new_s = reliable(accepted.join(st_f.select("tenant_id", "sale_id"),
                                   ["tenant_id", "sale_id"], "left_anti"))
    stored_dates = st_f.select("tenant_id", "date_id").distinct()
    dates = reliable(new_s.select("tenant_id", "date_id").distinct()
                     .join(stored_dates, ["tenant_id", "date_id"], "left_anti"))
    # Dimensions first, facts last.
    write_table(new_p.withColumn("created_at", F.current_timestamp()), target, "dim_products")
    write_table(new_c.withColumn("created_at", F.current_timestamp()), target, "dim_customers")
    write_table(new_s.withColumn("loaded_at", F.current_timestamp()), target, "fact_sales")
    rejected = checked.where(F.col("status") == "rejected")
    folder = f"{target.rstrip('/')}/rejected_sales"
    try:
        before = spark.read.parquet(folder).select("upload_id", "line_no")
        rejected = rejected.join(before, ["upload_id", "line_no"], "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    rejected = reliable(rejected)
    write_by_tenant(rejected, folder, ["upload_id", "line_no"])
    seed_tenants = (src.upload_files.where(F.col("source").startswith("seed_"))
                    .select("tenant_id").distinct())

    def count(df, name):
        return df.groupBy("tenant_id").agg(F.count(F.lit(1)).alias(name))
    out = seed_tenants
    for df, name in ((new_p, "products_added"), (new_c, "customers_added"), (dates, "dates_added"),
                     (new_s, "sales_added"), (rejected, "sales_rejected")):
        out = out.join(count(df, name), "tenant_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("tenant_id", *[F.coalesce(c, zero).alias(c) for c in
                                     ("products_added", "customers_added", "dates_added",
                                      "sales_added", "sales_rejected")])


# ---------------------------------------------------------------- upload loads

def _first_by_arrival(derived: DataFrame, key: str, status: DataFrame) -> DataFrame:
    """Per tenant and key, the row of the earliest file (received_at, then upload_id)."""
    order = status.select("upload_id", "received_at")
    d = derived.join(order, "upload_id")
    vals = [c for c in derived.columns if c not in ("tenant_id", key, "upload_id")]
    return C.keep_first(d, ["tenant_id", key], ["received_at", "upload_id"], vals).drop("received_at")


def upload_parts(files: DataFrame, rows: DataFrame):
    """Status of each sales upload, and all products, customers and facts that its lines give."""
    lines = reliable(C.upload_lines(files, rows))
    status = reliable(C.file_status(lines, files))
    valid = C.valid_upload_lines(files, rows, lines)
    dcust = reliable(C.derive_customers(valid))
    return status, C.derive_products(valid), dcust, C.derive_facts(valid, dcust)


def new_dimension_rows(derived: DataFrame, key: str, status: DataFrame, known: DataFrame) -> DataFrame:
    """Derived products or customers that are not known yet, each from the earliest file with it."""
    return _first_by_arrival(derived, key, status).join(
        known.select("tenant_id", key), ["tenant_id", key], "left_anti")


def upload_results(files: DataFrame, rows: DataFrame, products: DataFrame, customers: DataFrame,
                   facts: DataFrame):
    """New dimension rows, new facts and per-file status of the sales uploads."""
    status, dprod, dcust, dfact = upload_parts(files, rows)
    new_p = reliable(new_dimension_rows(dprod, "product_id", status, products))
    new_c = reliable(new_dimension_rows(dcust, "customer_id", status, customers))
    new_f = reliable(dfact.join(facts.select("tenant_id", "sale_id"), ["tenant_id", "sale_id"],
                                "left_anti"))
    return status, new_p, new_c, new_f


def upload_report(status, new_p, new_c, new_f) -> DataFrame:
    def count(df, name):
        return df.groupBy("upload_id").agg(F.count(F.lit(1)).alias(name))
    zero = F.lit(0).cast("long")
    out = status
    for df, name in ((new_f, "sales_added"), (new_p, "products_added"), (new_c, "customers_added")):
        out = out.join(count(df, name), "upload_id", "left")
    return out.select("upload_id", "tenant_id", "status", "reason", "rows_read",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("sales_added", "products_added", "customers_added")])


def load_upload(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load every admitted sales upload; one status row per file."""
    src = Warehouse(spark, root)
    target = working_copy(spark, root, ["dim_products", "dim_customers", "fact_sales"], warehouse)
    status, new_p, new_c, new_f = upload_results(
        src.upload_files, src.upload_rows, stored(spark, root, target, "dim_products"),
        stored(spark, root, target, "dim_customers"), stored(spark, root, target, "fact_sales"))
    write_table(new_p.withColumn("created_at", F.current_timestamp()), target, "dim_products")
    write_table(new_c.withColumn("created_at", F.current_timestamp()), target, "dim_customers")
    write_table(new_f.withColumn("loaded_at", F.current_timestamp()), target, "fact_sales")
    return upload_report(status, new_p, new_c, new_f)


def load_raw_files(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load sales files as clients sent them, CSV or workbook; one status row per file."""
    target = working_copy(spark, root, ["dim_products", "dim_customers", "fact_sales"], warehouse)
    raw = spark.read.parquet(f"{root.rstrip('/')}/raw_files.parquet")
    files, rows, unreadable = landing_from_raw(raw)
    status, new_p, new_c, new_f = upload_results(
        files, rows, stored(spark, root, target, "dim_products"),
        stored(spark, root, target, "dim_customers"), stored(spark, root, target, "fact_sales"))
    write_table(new_p.withColumn("created_at", F.current_timestamp()), target, "dim_products")
    write_table(new_c.withColumn("created_at", F.current_timestamp()), target, "dim_customers")
    write_table(new_f.withColumn("loaded_at", F.current_timestamp()), target, "fact_sales")
    revenue = new_f.groupBy("upload_id").agg(F.sum("total_amount").alias("revenue"))
    zero = F.lit(0).cast("long")
    refused = unreadable.select("upload_id", "tenant_id", F.lit("rejected").alias("status"),
                                F.lit("unreadable").alias("reason"),
                                *[zero.alias(c) for c in ("rows_read", "sales_added", "products_added",
                                                          "customers_added")])
    report = upload_report(status, new_p, new_c, new_f).unionByName(refused)
    return report.join(revenue, "upload_id", "left").withColumnRenamed("upload_id", "file_id").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(28,4)"))


def reload_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild dimensions and facts from all landing files, replacing the stored tables."""
    src = Warehouse(spark, root)
    target = warehouse or new_run_dir(spark, "warehouse")
    prods, custs, checked = _seed_results(src, _empty(spark, "dim_products"),
                                          _empty(spark, "dim_customers"))
    seed_facts = checked.where(F.col("status") == "accepted")
    _, up_p, up_c, up_f = upload_results(src.upload_files, src.upload_rows, prods, custs, seed_facts)
    products = prods.unionByName(up_p.drop("upload_id"))
    customers = custs.unionByName(up_c.drop("upload_id"))
    facts = seed_facts.select(*[c for c in up_f.columns]).unionByName(up_f)
    for df, name in ((products, "dim_products"), (customers, "dim_customers"),
                     (facts, "fact_sales")):
        ts = "loaded_at" if name == "fact_sales" else "created_at"
        write_table(df.withColumn(ts, F.lit(None).cast("timestamp")), target, name, mode="overwrite")
    p = read_table(spark, target, "dim_products").groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("products"))
    c = read_table(spark, target, "dim_customers").groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("customers"))
    f = read_table(spark, target, "fact_sales").groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("sales"), money_sum("total_amount").alias("revenue"))
    zero = F.lit(0).cast("long")
    return (p.join(c, "tenant_id", "full").join(f, "tenant_id", "full")
            .select("tenant_id", F.coalesce("products", zero).alias("products"),
                    F.coalesce("customers", zero).alias("customers"),
                    F.coalesce("sales", zero).alias("sales"), "revenue"))


# ---------------------------------------------------------------- anomalies

def save_anomalies(spark: SparkSession, root: str, warehouse: str | None = None,
                   threshold: float = 3.0) -> DataFrame:
    """Append one anomaly event per detected date that has none yet; returns appended events."""
    src = Warehouse(spark, root)
    target = working_copy(spark, root, ["forecast_events"], warehouse)
    detected = A.detect_anomalies(S.daily_series(src.fact_sales), threshold)
    new = reliable(A.new_anomaly_events(detected, stored(spark, root, target, "forecast_events")))
    write_table(A.as_event_rows(new), target, "forecast_events")
    return new


def anomaly_run(spark: SparkSession, root: str, warehouse: str | None = None,
                threshold: float = 3.0, min_dates: int = 7) -> DataFrame:
    """Detect and store anomalies per tenant; status and counts per tenant."""
    src = Warehouse(spark, root)
    target = working_copy(spark, root, ["forecast_events"], warehouse)
    # Daily totals are chosen rather than sales, which one tenant can have millions of.
    totals = reliable(S.daily_totals(src.fact_sales))
    dates = totals.groupBy("tenant_id").agg(F.count("ds").alias("dates"))
    eligible = dates.where(F.col("dates") >= min_dates).select("tenant_id")
    daily = totals.join(eligible, "tenant_id", "left_semi").withColumnRenamed("y_exact", "y")
    series = reliable(S.fill_days(spread_by(daily, "tenant_id")))
    detected = reliable(A.detect_anomalies(spread_by(series, "tenant_id"), threshold))
    new = reliable(A.new_anomaly_events(detected, stored(spark, root, target, "forecast_events")))
    write_table(A.as_event_rows(new), target, "forecast_events")
    found = detected.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("found"))
    kept = new.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("stored"))
    ok = F.col("dates") >= min_dates
    zero = F.lit(0).cast("long")
    return (dates.join(found, "tenant_id", "left").join(kept, "tenant_id", "left")
            .select("tenant_id", F.when(ok, "ok").otherwise("insufficient_data").alias("status"),
                    F.when(ok, F.coalesce("found", zero)).otherwise(zero).alias("found"),
                    F.when(ok, F.coalesce("stored", zero)).otherwise(zero).alias("stored")))


# ---------------------------------------------------------------- forecast runs

def store_runs(spark: SparkSession, target: str, runs: DataFrame, values: DataFrame) -> None:
    """Append values first, then run rows: a run row marks its values as complete."""
    write_table(values, target, "forecast_values")
    write_table(runs, target, "forecast_runs")


def save_forecast(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Re-save stored runs with values as new runs (fresh, increasing ids)."""
    src = Warehouse(spark, root)
    target = working_copy(spark, root, ["forecast_runs", "forecast_values"], warehouse)
    runs_now = stored(spark, root, target, "forecast_runs")
    bounds = runs_now.agg(F.max("id").alias("hi"), F.min("id").alias("lo")).first()
    shift = (bounds["hi"] or 0) - (bounds["lo"] or 0) + 1
    vals = src.forecast_values.dropDuplicates(["run_id", "ds"])
    runs = src.forecast_runs.join(vals.select("run_id").distinct()
                                  .withColumnRenamed("run_id", "id"), "id", "left_semi")
    runs = reliable(runs.withColumn("new_id", F.col("id") + F.lit(shift)))
    new_vals = reliable(vals.join(runs.select(F.col("id").alias("run_id"), "new_id"), "run_id")
                        # A stored null lower bound stands for zero.
                        .select(F.col("new_id").alias("run_id"), "ds", "yhat",
                                F.coalesce("yhat_lower", F.lit(0.0)).alias("yhat_lower"), "yhat_upper"))
    store_runs(spark, target,
               runs.drop("id").withColumnRenamed("new_id", "id").withColumn("created_at", F.current_timestamp()),
               new_vals)
    counts = new_vals.groupBy("run_id").agg(F.count(F.lit(1)).alias("values_written"))
    return (runs.join(counts, runs["new_id"] == counts["run_id"])
            .select(F.col("id").alias("old_run_id"), F.col("new_id").alias("new_run_id"),
                    "tenant_id", "values_written"))


def client_forecast(spark: SparkSession, root: str, warehouse: str | None = None,
                    horizon: int = 30, as_of: str = "2027-01-01") -> DataFrame:
    """Fit the ensemble for every tenant, score quality and store one run per tenant."""
    src = Warehouse(spark, root)
    target = working_copy(spark, root, ["forecast_runs", "forecast_values"], warehouse)
    series = reliable(S.daily_series(src.fact_sales))
    values, meta = forecast_ensemble(series, src.holidays, horizon)
    tenants = src.tenants()
    no_data = tenants.join(series.select("tenant_id").distinct(), "tenant_id", "left_anti")
    values = reliable(values.drop("method").unionByName(
        empty_forecast(no_data, as_of, horizon).drop("method")))
    quality = Q.warehouse_quality(src.fact_sales, tenants)
    base = stored(spark, root, target, "forecast_runs").agg(F.max("id")).first()[0] or 0
    meta_all = (tenants.join(meta, "tenant_id", "left").join(quality, "tenant_id", "left")
                .withColumn("new_id", F.lit(base + 1) + F.monotonically_increasing_id()))
    runs = reliable(meta_all.select(
        F.col("new_id").alias("id"), "tenant_id",
        F.when(F.col("method") == "moving_average", "Moving Average").otherwise("Ensemble")
        .alias("algorithm"), F.lit(horizon).alias("horizon"), "mae", "rmse", "mape",
        "training_start", "training_end", "training_days",
        F.to_json("weights").alias("weights_json"),
        F.coalesce(F.nullif(F.array_join("errors", "; "), F.lit("")),
                   F.when(F.col("method").isNull(), F.lit("no sales data"))).alias("error_msg"),
        F.col("score").cast("double").alias("data_quality_score"), F.current_timestamp().alias("created_at")))
    vals = reliable(values.join(runs.select(F.col("id").alias("run_id"), "tenant_id"), "tenant_id")
                    .select("run_id", "ds", "yhat", "yhat_lower", "yhat_upper"))
    store_runs(spark, target, runs, vals)
    counts = vals.groupBy("run_id").agg(F.count(F.lit(1)).alias("values_written"))
    return runs.join(counts, runs["id"] == counts["run_id"]).drop("run_id")


def whatif_forecast(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    """Every saved scenario applied to a fresh ensemble forecast of its tenant."""
    src = Warehouse(spark, root)
    # Daily series are chosen rather than sales, which one tenant can have millions of.  They
    # are stored first, as Spark would move the join down to the sales.
    with_scen = reliable(S.daily_series(src.fact_sales)).join(
        src.scenarios.select("tenant_id").distinct(), "tenant_id", "left_semi")
    values, _ = forecast_ensemble(reliable(with_scen), src.holidays, horizon)
    return SC.scenario_corridor(src.scenarios, values)


def _insight_inputs(src: Warehouse):
    tenants = src.tenants()
    quality = Q.warehouse_quality(src.fact_sales, tenants)
    kpi = I.kpi_figures(src.fact_sales)
    return tenants, quality, kpi


def insights(spark: SparkSession, root: str) -> DataFrame:
    """Insight rows from the stored latest forecast, stored anomalies and stored facts."""
    src = Warehouse(spark, root)
    tenants, quality, kpi = _insight_inputs(src)
    latest = RU.latest_forecast(src.forecast_runs, src.forecast_values)
    trend = RU.forecast_trend(latest)
    anomalies = A.recent_anomalies(src.forecast_events).where(F.col("list") == "latest")
    lr = RU.latest_runs(src.forecast_runs)
    acc = (lr.join(src.forecast_runs.select("id", "weights_json"), "id")
           .select("tenant_id", "mae",
                   F.from_json("weights_json", "map<string,double>").alias("weights")))
    return I.insights(tenants, trend, anomalies, acc, quality, kpi)


def client_insights(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    """Refit the ensemble, detect anomalies and score quality, then emit insight rows."""
    src = Warehouse(spark, root)
    tenants, quality, kpi = _insight_inputs(src)
    series = reliable(S.daily_series(src.fact_sales))
    values, meta = forecast_ensemble(series, src.holidays, horizon)
    values = reliable(values)
    trend = RU.forecast_trend(values.withColumn("run_id", F.lit(None).cast("long")))
    # The anomalies are new events and also replace stored ones: detect them once.
    detected = reliable(A.detect_anomalies(series))
    recent = (A.as_event_rows(detected.select("tenant_id", "date", F.lit("anomaly").alias("type"),
                                              "severity", "description"))
              .unionByName(src.forecast_events.where(F.col("type") == "anomaly")
                           .join(detected.select("tenant_id", "date"), ["tenant_id", "date"],
                                 "left_anti")))
    anomalies = A.recent_anomalies(recent).where(F.col("list") == "latest")
    acc = meta.select("tenant_id", "mae", "weights")
    return I.insights(tenants, trend, anomalies, acc, quality, kpi)


# ---------------------------------------------------------------- exports

# Empty text is written as "", a null as nothing.
CSV_FORMAT = {"header": True, "escape": '"', "dateFormat": "yyyy-MM-dd",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each tenant's sales detail as CSV with a header, ordered by date then sale id.

    Rows are range-partitioned on (tenant, date, sale id), so each tenant folder holds
    part files that are sorted and, taken in name order, continue one another; a tenant
    larger than one partition is spread over several writers instead of one.  Texts read
    back as they are stored, line breaks, quotes and empty ones included.
    """
    src = Warehouse(spark, root)
    out = out or new_run_dir(spark, "export-sales")
    detail = R.sales_detail(src.fact_sales, src.dim_products, src.dim_customers)
    (detail.repartitionByRange("tenant_id", "date_id", "sale_id")
     .sortWithinPartitions("tenant_id", "date_id", "sale_id")
     .write.mode("overwrite").partitionBy("tenant_id")
     .csv(out, **CSV_FORMAT))
    schema = ("sale_id string, date_id date, product string, category string, customer string, "
              "region string, quantity long, unit_price decimal(18,4), total_amount decimal(18,4), "
              "tenant_id string")
    # With another text for nulls than the empty one, "" stays a text and nothing is a null.
    back = spark.read.schema(schema).csv(out, multiLine=True, nullValue="\0", **CSV_FORMAT)
    return back.select("tenant_id", "sale_id", "date_id", "product", "category", "customer",
                       "region", "quantity", "unit_price", "total_amount")


def export_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each tenant's latest run as CSV (date, forecast, lower, upper); report the rest."""
    src = Warehouse(spark, root)
    out = out or new_run_dir(spark, "export-forecast")
    latest = RU.latest_forecast(src.forecast_runs, src.forecast_values)
    rows = latest.select("tenant_id", "run_id", F.col("ds").alias("date"),
                         F.col("yhat").alias("forecast"), F.col("yhat_lower").alias("lower"),
                         F.col("yhat_upper").alias("upper"))
    (rows.drop("run_id").repartition("tenant_id").sortWithinPartitions("tenant_id", "date")
     .write.mode("overwrite").partitionBy("tenant_id")
     .csv(f"{out}/forecasts", header=True, emptyValue="", dateFormat="yyyy-MM-dd",
          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
    (src.tenants().join(src.forecast_runs.select("tenant_id").distinct(), "tenant_id", "left_anti")
     .withColumn("status", F.lit("not_found"))
     .write.mode("overwrite").csv(f"{out}/not_found", header=True))
    return rows


EXPORT_SALES_SQL = """
SELECT f.tenant_id, f.sale_id, f.date_id, p.name AS product, p.category, c.name AS customer,
       c.region, f.quantity, f.unit_price, f.total_amount
FROM fact_sales f JOIN dim_products p USING (tenant_id, product_id)
JOIN dim_customers c USING (tenant_id, customer_id)
"""

EXPORT_FORECAST_SQL = """
WITH lr AS (SELECT * FROM forecast_runs r
            WHERE id = (SELECT max(id) FROM forecast_runs r2 WHERE r2.tenant_id = r.tenant_id))
SELECT lr.tenant_id, lr.id AS run_id, v.ds AS date, v.yhat AS forecast, v.yhat_lower AS lower,
       v.yhat_upper AS upper
FROM lr JOIN (SELECT DISTINCT * FROM forecast_values) v ON v.run_id = lr.id
"""

"""Warehouse tables: fixed schemas, tenant-partitioned Parquet, read and write.

Tables are read with an explicit schema, so a folder written before a column
existed still reads under the current schema (the new column is null).  Tenants
are partitioned into a fixed number of folders, as one folder for each would make
listing and writing slower with every tenant; within a folder the rows are sorted
by tenant, so filters on ``tenant_id`` skip the files and row groups of others.
"""

from __future__ import annotations

import functools

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "fact_sales": (
        "sale_id string, tenant_id string, date_id date, product_id string, customer_id string, "
        "quantity long, unit_price decimal(18,4), total_amount decimal(18,4), region string, "
        "loaded_at timestamp"),
    "dim_products": (
        "product_id string, tenant_id string, name string, category string, "
        "unit_price decimal(18,4), created_at timestamp"),
    "dim_customers": (
        "customer_id string, tenant_id string, name string, email string, region string, "
        "country string, created_at timestamp"),
    "upload_files": (
        "upload_id long, tenant_id string, source string, file_name string, file_size long, "
        "received_at timestamp, header array<string>"),
    "upload_rows": "upload_id long, line_no long, cells array<string>",
    "forecast_runs": (
        "id long, tenant_id string, algorithm string, horizon int, mae double, rmse double, "
        "mape double, training_start date, training_end date, training_days int, "
        "weights_json string, error_msg string, data_quality_score double, created_at timestamp"),
    "forecast_values": "run_id long, ds date, yhat double, yhat_lower double, yhat_upper double",
    "forecast_events": (
        "id long, tenant_id string, date date, type string, severity double, "
        "description string, created_at timestamp"),
    "app_users": (
        "id long, email string, role string, status string, business_name string, "
        "created_at timestamp, approved_at timestamp, last_login_at timestamp, "
        "last_activity_at string"),
    "app_clients": "id long, user_id long, tenant_id string, db_path string, created_at timestamp",
    "scenarios": (
        "scenario_id long, tenant_id string, name string, price_change_pct double, "
        "demand_shock_pct double, promo_boost_pct double, residual_std double, "
        "created_at timestamp"),
    "holidays": "country string, ds date, name string",
}

TENANT_FOLDERS = 16

# Tables stored partitioned by tenant in a warehouse folder.
TENANT_TABLES = ("fact_sales", "dim_products", "dim_customers", "forecast_runs",
                 "forecast_events")


def _read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    found = _read_stored(spark, path, schema)
    return None if found is None else found.select(*_names(schema))


def find_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A stored table under its current schema, or None when the folder has none.

    Rows delivered with the folder lie in ``<root>/<name>.parquet``, rows written by the
    jobs in ``<root>/<name>``; a table is both together.
    """
    root = root.rstrip("/")
    parts = [p for path in (f"{root}/{name}.parquet", f"{root}/{name}")
             if (p := _read_if_stored(spark, path, SCHEMAS[name])) is not None]
    return functools.reduce(DataFrame.unionByName, parts) if parts else None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse or landing table; it must exist."""
    found = find_table(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"no table {name} in {root}")
    return found


def _names(schema: str) -> list[str]:
    from pyspark.sql.types import _parse_datatype_string
    return [f.name for f in _parse_datatype_string(schema).fields]


def tenant_list(fact_sales: DataFrame, app_clients: DataFrame) -> DataFrame:
    """Every tenant known to the platform: with a client account or with sales."""
    return (app_clients.select("tenant_id")
            .unionByName(fact_sales.select("tenant_id"))
            .where(F.col("tenant_id").isNotNull())
            .distinct())


def write_by_tenant(df: DataFrame, path: str, order: list[str], mode: str = "append") -> None:
    """Write rows into folders of tenants, sorted by tenant and ``order``.

    Rows are range-partitioned first: each task writes a contiguous slice, so a folder
    gets a few files rather than one per task, and a very large tenant is still split
    over many writers.  Sorted files have narrow Parquet min/max statistics.  Rows added
    to a table that has a folder for each tenant go into such folders too.
    """
    folder = "tenant_folder"
    if mode == "append" and "tenant_id" in _folder_columns(df.sparkSession, path):
        folder = "tenant_id"
    else:
        df = df.withColumn(folder, F.pmod(F.xxhash64("tenant_id"), F.lit(TENANT_FOLDERS)).cast("int"))
    order = list(dict.fromkeys([folder, "tenant_id", *order]))
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode(mode).partitionBy(folder).parquet(path)


def _folder_columns(spark: SparkSession, path: str) -> list[str]:
    """The columns that the folder names of a stored table give, none before its first rows."""
    found = _read_stored(spark, path, "no_column int")
    return [] if found is None else found.columns[1:]


def write_table(df: DataFrame, root: str, name: str, mode: str = "append") -> None:
    """Write a warehouse table; tenant tables are partitioned by tenant."""
    if mode == "overwrite" and _read_if_stored(
            df.sparkSession, f"{root.rstrip('/')}/{name}.parquet", SCHEMAS[name]) is not None:
        raise ValueError(f"{root}/{name}.parquet was delivered with the folder and is not replaced; "
                         "rebuild into another folder")
    writer = df.select(*_names(SCHEMAS[name]))
    if name in TENANT_TABLES:
        order = {"fact_sales": ["date_id", "sale_id"], "forecast_events": ["date"],
                 "dim_products": ["product_id"], "dim_customers": ["customer_id"],
                 "forecast_runs": ["id"]}[name]
        write_by_tenant(writer, f"{root.rstrip('/')}/{name}", order, mode)
    else:
        writer.write.mode(mode).parquet(f"{root.rstrip('/')}/{name}")


class Warehouse:
    """Lazy accessor for the tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def tenants(self) -> DataFrame:
        return tenant_list(self.fact_sales, self.app_clients)

"""Platform account views for the administrator and client dashboards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import parse_instant
from tillcast.functions.money import money_sum


def account_status_counts(users: DataFrame) -> DataFrame:
    """Client, approved-client, pending and disabled account counts in one row."""
    client = F.col("role") == "client"
    return users.agg(
        F.count_if(client).cast("long").alias("total_users"),
        F.count_if(client & (F.col("status") == "approved")).cast("long").alias("approved"),
        F.count_if(F.col("status") == "pending").cast("long").alias("pending"),
        F.count_if(F.col("status") == "disabled").cast("long").alias("disabled"))


def account_roster(users: DataFrame, clients: DataFrame) -> DataFrame:
    """Client accounts with their warehouse location, newest first."""
    c = clients.select(F.col("user_id").alias("id"), "db_path", "tenant_id")
    return (users.where(F.col("role") == "client")
            .join(c, "id", "left")
            .select("id", "email", "business_name", "status", "created_at",
                    "last_activity_at", "db_path", "tenant_id")
            .orderBy(F.desc("created_at"), "id"))


def admin_analytics(users: DataFrame, clients: DataFrame) -> DataFrame:
    """The roster with the platform-wide counts repeated on every row.

    The counts are a single global aggregate row, so it is broadcast and joined
    on a constant key: its size is one row whatever the number of accounts.
    """
    counts = account_status_counts(users).select(
        F.lit(1).alias("_k"),
        F.col("total_users").alias("total_clients"),
        F.col("approved").alias("approved_clients"), "pending", "disabled")
    return (account_roster(users, clients).withColumn("_k", F.lit(1))
            .join(F.broadcast(counts), "_k", "inner").drop("_k")
            .orderBy(F.desc("created_at"), "id"))


def list_accounts(users: DataFrame) -> DataFrame:
    """All accounts (view ``all``) and pending ones (view ``pending``), newest first."""
    cols = ["id", "email", "role", "status", "business_name", "created_at", "last_login_at"]
    all_rows = users.select(F.lit("all").alias("view"), *cols)
    pending = users.where(F.col("status") == "pending").select(F.lit("pending").alias("view"), *cols)
    return all_rows.unionByName(pending).orderBy("view", F.desc("created_at"), "id")


def inactive_accounts(users: DataFrame, as_of: datetime | str = "2027-01-01T00:00:00Z",
                      idle_days: int = 30) -> DataFrame:
    """Approved client accounts idle for ``idle_days`` whole days or more at ``as_of``.

    Null, empty or unparseable activity times count as active.
    """
    as_of_ts = F.to_timestamp(F.lit(str(as_of).replace("Z", "+00:00")))
    last = parse_instant(F.col("last_activity_at"))
    idle = F.floor((F.unix_micros(as_of_ts) - F.unix_micros(last)) / F.lit(86_400_000_000)).cast("long")
    return (users.where((F.col("role") == "client") & (F.col("status") == "approved"))
            .select("id", "email", last.alias("last_activity"), idle.alias("idle_days"))
            .where(F.col("idle_days") >= idle_days))


def client_dashboard(clients: DataFrame, facts: DataFrame, runs: DataFrame) -> DataFrame:
    """One headline row per client account: data presence, KPIs and latest run id."""
    agg = facts.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"))
    latest = runs.groupBy("tenant_id").agg(F.max("id").alias("latest_run_id"))
    zero = F.lit(0).cast("long")
    return (clients.select("tenant_id", "user_id")
            .join(agg, "tenant_id", "left").join(latest, "tenant_id", "left")
            .select("tenant_id", "user_id",
                    (F.coalesce("total_orders", zero) > 0).alias("has_data"),
                    F.coalesce("total_orders", zero).alias("total_orders"),
                    "total_revenue",
                    F.coalesce("unique_customers", zero).alias("unique_customers"),
                    F.coalesce("unique_products", zero).alias("unique_products"),
                    "latest_run_id"))

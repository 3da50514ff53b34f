"""Continuously maintained daily revenue, units and sale count per tenant.

Stored sales arrive as Parquet files in a folder.  A streaming aggregation
keeps running totals per (tenant, date) in the state store - late rows update
their own date, nothing is dropped, so there is no watermark; the state is
bounded by tenants x calendar days, not by rows.  Each micro-batch emits the
updated totals of the keys it touched; ``foreachBatch`` writes them under the
batch id, overwriting that batch's folder, so a retried batch replaces its own
output and a restart from the checkpoint never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.money import money_sum
from tillcast.sources.warehouse import SCHEMAS


def sales_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["fact_sales"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def daily_totals_stream(sales: DataFrame) -> DataFrame:
    return sales.groupBy("tenant_id", "date_id").agg(
        money_sum("total_amount").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).alias("sales"))


def start_daily_rollup(spark: SparkSession, source: str, output: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Start the rollup query; returns the ``StreamingQuery``."""
    totals = daily_totals_stream(sales_stream(spark, source, files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}"))

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_daily(spark: SparkSession, output: str) -> DataFrame:
    """The latest totals per (tenant, date): each key's row from its newest batch."""
    schema = ("tenant_id string, date_id date, revenue decimal(28,2), units long, sales long, "
              "batch_id long")
    rows = spark.read.schema(schema).parquet(output)
    latest = rows.groupBy("tenant_id", "date_id").agg(
        F.max_by(F.struct("revenue", "units", "sales"), "batch_id").alias("r"))
    return latest.select("tenant_id", "date_id", "r.revenue", "r.units", "r.sales")

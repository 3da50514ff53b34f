"""Intermediate tables of corpus jobs, kept in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import new_run_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps no longer depend on the executors that made it, so the shuffle files
    behind it are dropped as soon as it is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def parts_of(docs: DataFrame, column: str = "text", each: int = 64 << 20) -> int:
    """How many parts of about ``each`` bytes the values of a column fill."""
    size = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return size // each + 1

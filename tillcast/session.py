"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "tillcast",
                shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    The session time zone is pinned to UTC because stored timestamps are UTC
    and calendar logic must not depend on the machine's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    Uses ``spark.checkpoint.dir`` as configured for the cluster, where it must be set.
    Only a local session without it gets a folder under the system temp dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile
        root = tempfile.mkdtemp(prefix="tillcast-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one job run under the shared root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def reliable(df):
    """Materialise a DataFrame as Parquet in the shared scratch folder and read it back.

    This cuts the lineage (a lost executor recomputes nothing before this point)
    and lets an expensive result feed several later steps.  Parquet is used rather
    than RDD checkpoint files because it is columnar, compressed and read vectorised.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread_by(df, *keys):
    """Hash-partition rows by ``keys`` into an explicit number of partitions.

    Used before CPU-heavy per-group Python work (model fits, bootstrap draws) whose
    input is small in bytes: adaptive execution sizes shuffle partitions by bytes
    and would merge such input into very few tasks.  A later ``groupBy(keys)``
    reuses this partitioning without another shuffle.
    """
    spark = df.sparkSession
    # One more than other shuffles have: Spark drops a repartitioning that its input already
    # has, and adaptive execution would merge the tasks after all.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")) + 1, 4 * _cores(spark))
    return df.repartition(parts, *keys)


def _cores(spark) -> int:
    """Task slots of the application (default parallelism), or 8 when not known."""
    value = spark.conf.get("spark.default.parallelism", None)
    if value:
        return int(value)
    try:
        return spark.sparkContext.defaultParallelism
    except (AttributeError, NotImplementedError):
        # Sessions without a local SparkContext (Spark Connect) do not expose it.
        return 8

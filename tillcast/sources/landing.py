"""Landing area: raw sales files stored as a header plus lines of text cells.

``upload_files`` holds one row per file (with its header) and ``upload_rows``
one row per data line (``cells`` aligned with the header).  Everything that is
decided once per file - admission, header normalisation, which column holds
the date or revenue - is computed on the small per-file table and then joined
to the lines by ``upload_id``; cells are picked from the line's array by
position, so lines are never exploded into one row per cell unless a long
record layout is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.text import cell_or_null, header_plain, header_upload

MAX_BYTES = 10 * 1024 * 1024
SEED_SOURCES = ("seed_products", "seed_customers", "seed_sales")
# Accepted file extensions per source.
SALES_EXTENSIONS = ("csv", "xlsx", "xls")
ADHOC_EXTENSIONS = ("csv",)

# Column aliases, first match wins.
UPLOAD_DATE_ALIASES = ("date", "order_date", "sale_date", "transaction_date", "purchase_date")
UPLOAD_REVENUE_SOURCES = ("revenue", "total_amount", "quantity*unit_price", "amount", "sales")
ADHOC_DATE_ALIASES = ("date",)
ADHOC_REVENUE_SOURCES = ("revenue", "total_amount", "quantity*unit_price")
QUALITY_DATE_ALIASES = ("date", "order_date", "transaction_date", "sale_date", "purchase_date",
                        "timestamp", "time", "created_at", "ordered_at")
QUALITY_REVENUE_ALIASES = ("revenue", "total_amount", "total", "sales", "amount", "total_sales",
                           "sale_amount", "net_sales", "gross_sales", "subtotal", "line_total",
                           "price_total")
QUALITY_QUANTITY_ALIASES = ("quantity", "qty", "units", "count", "num_units")
QUALITY_PRICE_ALIASES = ("unit_price", "price", "unit_cost", "item_price", "cost")


def extension(file_name: Column) -> Column:
    """Lower-cased text after the last dot ('' when there is none)."""
    return F.when(F.instr(file_name, ".") > 0,
                  F.lower(F.substring_index(file_name, ".", -1))).otherwise(F.lit(""))


def admit_files(files: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Admission decision per file: extension by source, then size, then emptiness."""
    ext = extension(F.col("file_name"))
    allowed = F.when(F.col("source") == "adhoc", ext.isin(*ADHOC_EXTENSIONS)) \
        .otherwise(ext.isin(*SALES_EXTENSIONS))
    reason = (F.when(~allowed, "file_type")
              .when(F.col("file_size") > max_bytes, "too_large")
              .when((F.col("file_size") == 0) | (F.coalesce(F.size("header"), F.lit(0)) <= 0),
                    "empty_file"))
    return files.select("upload_id", "tenant_id", "source", ext.alias("extension"),
                        F.when(reason.isNull(), "admitted").otherwise("rejected").alias("status"),
                        reason.alias("reason"))


def normalized_header(profile: str) -> Column:
    norm = header_upload if profile == "upload" else header_plain
    return F.transform(F.coalesce("header", F.array().cast("array<string>")), lambda h: norm(h))


def has_clash(h: Column) -> Column:
    return F.size(F.array_distinct(h)) < F.size(h)


def normalize_headers(files: DataFrame) -> DataFrame:
    """One row per file, header position (from 1) and profile, with clash flags."""
    out = []
    for profile in ("upload", "adhoc", "quality"):
        h = normalized_header(profile)
        f = files.select("upload_id", F.lit(profile).alias("profile"),
                         F.arrays_zip(F.col("header").alias("original"),
                                      h.alias("normalized")).alias("z"))
        f = f.select("upload_id", "profile", F.posexplode("z").alias("p", "e"))
        out.append(f.select("upload_id", "profile", (F.col("p") + 1).cast("int").alias("position"),
                            F.col("e.original").alias("original"),
                            F.col("e.normalized").alias("normalized")))
    df = out[0].unionByName(out[1]).unionByName(out[2])
    clash = (df.groupBy("upload_id", "profile", "normalized").agg(F.count(F.lit(1)).alias("n")))
    return (df.join(clash, ["upload_id", "profile", "normalized"])
            .select("upload_id", "profile", "position", "original", "normalized",
                    (F.col("n") > 1).alias("clash")))


def first_present(h: Column, aliases: Sequence[str]) -> Column:
    """Name of the first alias present in the header array (null if none)."""
    return F.coalesce(*[F.when(F.array_contains(h, a), F.lit(a)) for a in aliases])


def position_of(h: Column, name: Column | str) -> Column:
    """1-based position of a name in the header array, null if absent."""
    name = F.lit(name) if isinstance(name, str) else name
    return F.nullif(F.array_position(h, name), F.lit(0)).cast("int")


def cell(cells: Column, pos: Column) -> Column:
    """Cell text at a 1-based position (null when absent or missing)."""
    return cell_or_null(F.get(cells, pos - 1))


def raw_cell(cells: Column, pos: Column) -> Column:
    return F.get(cells, pos - 1)


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per (upload_id, line_no); repeated deliveries of a line are identical copies.

    The lines are hash-partitioned by (file, line) into the configured number of
    shuffle partitions first; the de-duplication reuses that partitioning, and the
    explicit count keeps the CPU-heavy cell parsing that follows spread over all
    cores even when the raw lines are few bytes (adaptive execution would merge
    small shuffle blocks into one task).
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "upload_id", "line_no").dropDuplicates(["upload_id", "line_no"])


def lines_of(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct lines of the given files, each with its file's columns.

    Lines are matched to the (small) per-file table first, so only lines of the
    selected files are shuffled for de-duplication.
    """
    return distinct_lines(rows.join(files, "upload_id"))


def known_cells(lines: DataFrame) -> DataFrame:
    """The lines with null for each missing cell.

    One pass over the array does it for all cells.  A test for each picked cell makes the
    generated code of a step so long that Java no longer compiles it, and runs it many times slower.
    """
    return lines.withColumn("cells", F.transform("cells", cell_or_null))


def file_records(files: DataFrame, rows: DataFrame, profile_of: Column) -> DataFrame:
    """Long text records: one row per distinct line and header position."""
    f = files.select("upload_id", "tenant_id", "source", profile_of.alias("h"))
    lines = lines_of(rows, f)
    return (lines.select("upload_id", "tenant_id", "source", "line_no", "cells",
                         F.posexplode("h").alias("p", "column"))
            .select("tenant_id", "source", "upload_id", "line_no",
                    (F.col("p") + 1).cast("int").alias("position"), "column",
                    cell_or_null(F.get("cells", F.col("p"))).alias("value")))


def read_seed_csv(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Seed files as text records keyed by the trimmed, lower-cased header name."""
    seeds = files.where(F.col("source").isin(*SEED_SOURCES))
    return file_records(seeds, rows, normalized_header("plain")).select(
        "tenant_id", "source", "upload_id", "line_no", "column", "value")


def read_upload_csv(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Sales and ad-hoc files as records named by the profile-normalised header.

    Files whose normalised header repeats a name are left out.
    """
    h = F.when(F.col("source") == "upload", normalized_header("upload")) \
        .otherwise(normalized_header("adhoc"))
    f = (files.where(F.col("source").isin("upload", "adhoc") & (F.size("header") > 0))
         .withColumn("h", h).where(~has_clash(F.col("h"))))
    return file_records(f, rows, F.col("h")).select("upload_id", "line_no", "position", "column",
                                                   "value")

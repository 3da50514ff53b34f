"""Sales files as clients sent them, turned into the landing layout of headers and lines."""

from __future__ import annotations

import csv
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched, count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import reliable
from tillcast.sources.csv_files import csv_rows
from tillcast.sources.landing import MAX_BYTES, SALES_EXTENSIONS, extension
from tillcast.sources.workbook import first_sheet_rows

LINES = pa.schema([("upload_id", pa.int64()), ("line_no", pa.int64()), ("cells", pa.list_(pa.string()))])
# What a file raises that is cut short, encrypted, or not what its name says.
BROKEN = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, OSError, ValueError, LookupError, ArithmeticError,
          AttributeError, TypeError, RuntimeError, csv.Error)
UNREADABLE = -1


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, kind, content in zip(*(batch.column(k) for k in ("file_id", "kind", "content"))):
            file, kind, content = file.as_py(), kind.as_py(), content.as_py()
            try:
                lines = csv_rows(content, errors="strict") if kind == "csv" else first_sheet_rows(content)
                for some in batched(zip(count(), lines), 10_000):
                    yield pa.RecordBatch.from_pylist(
                        [{"upload_id": file, "line_no": i, "cells": c} for i, c in some], LINES)
            except BROKEN:  # lines given so far are ignored with their file
                yield pa.RecordBatch.from_pylist([{"upload_id": file, "line_no": UNREADABLE, "cells": []}], LINES)


def raw_files_in(spark: SparkSession, folder: str, tenant_id: str) -> DataFrame:
    """All files of a tenant's folder with their bytes, as ``landing_from_raw`` takes them."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return found.select(F.xxhash64("path").alias("file_id"), F.lit(tenant_id).alias("tenant_id"),
                        F.substring_index("path", "/", -1).alias("file_name"),
                        F.col("modificationTime").alias("received_at"), "content")


def landing_from_raw(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Files with their headers, their data lines, and the files that cannot be read.

    CSV and workbook lines have the same shape, so every later step treats them alike.  Files that are refused by extension or size are not opened.
    """
    kind = extension(F.col("file_name"))
    opened = raw.where(kind.isin(*SALES_EXTENSIONS) & F.octet_length("content").between(1, MAX_BYTES))
    lines = reliable(opened.select("file_id", kind.alias("kind"), "content").mapInArrow(
        _parse, "upload_id long, line_no long, cells array<string>"))
    files = raw.select(F.col("file_id").alias("upload_id"), "tenant_id", F.lit("upload").alias("source"), "file_name",
                       F.octet_length("content").cast("long").alias("file_size"), "received_at")
    bad = lines.where(F.col("line_no") == UNREADABLE).select("upload_id")
    headers = lines.where("line_no = 0").select("upload_id", F.col("cells").alias("header"))
    return (files.join(bad, "upload_id", "left_anti").join(headers, "upload_id", "left")
            .withColumn("header", F.coalesce("header", F.array().cast("array<string>"))),
            lines.where("line_no > 0").join(bad, "upload_id", "left_anti"), files.join(bad, "upload_id"))

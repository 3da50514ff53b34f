"""Raw CSV landing files read into the landing layout (one row per file, one per line).

Files are parsed one by one, many at a time over the cluster, so lines keep their file
order and have as many cells as the file gives them.  Quoted cells may hold commas,
doubled quotes and line breaks.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES = pa.schema([("file_path", pa.string()), ("line_no", pa.int32()), ("cells", pa.list_(pa.string()))])


def csv_rows(content: bytes, errors: str = "replace") -> Iterator[list[str]]:
    """Cells of each line of a CSV file, blank lines left out, trailing empty cells dropped."""
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", errors=errors, newline="")
    for cells in csv.reader(text):
        if cells:
            while cells and not cells[-1]:
                cells.pop()
            yield cells


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, line_no, cells)`` for every line of the CSV files under ``path``.

    Line 0 is the header row; data lines count from 1 and blank lines do not count.  Empty
    cells inside a line are empty text; trailing empty cells are dropped (both read as
    missing).  Bytes that are not UTF-8 become replacement characters.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                held = []
                for number, cells in enumerate(csv_rows(content.as_py())):
                    held.append({"file_path": file, "line_no": number, "cells": cells})
                    if len(held) == 10_000:
                        yield pa.RecordBatch.from_pylist(held, LINES)
                        held = []
                yield pa.RecordBatch.from_pylist(held, LINES)

    files = (spark.read.format("binaryFile")
             .options(recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]").load(path))
    return files.select("path", "content").mapInArrow(parse, "file_path string, line_no int, cells array<string>")


def landing_from_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into a per-file header table and the data lines."""
    header = lines.where(F.col("line_no") == 0).select("file_path", F.col("cells").alias("header"))
    data = lines.where(F.col("line_no") > 0)
    return header, data

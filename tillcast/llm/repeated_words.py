"""Removal of word passages that an earlier document already has.

Windows are compared level by level.  The first level compares short windows, chosen so
that every long window holds one.  Only where a short window occurs in several documents
are the windows of twice its length compared, so text without repeats never reaches the
longer levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.staging import stage
from tillcast.llm.symbols import Passages, anchor_runs, text_blocks, words

WINDOWS = "doc_id long, version long, start int, windows int, key long"


def _rows(part, doc, start, windows, key) -> pa.RecordBatch:
    take = pa.array(doc)
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id").take(take), part.column("version").take(take),
         pa.array(start, pa.int32()), pa.array(windows, pa.int32()), pa.array(key.view(np.int64))],
        ["doc_id", "version", "start", "windows", "key"])


def short_windows(docs: DataFrame, length: int) -> DataFrame:
    """For each window of ``length`` words the short window that stands for it.

    A run of neighbouring windows with the same short window is one row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches):
            symbols, bounds = words(data, offsets)
            first, count, key = anchor_runs(symbols, bounds, (length + 1) // 2, length)
            doc = np.searchsorted(bounds, first, "right") - 1
            yield _rows(part, doc, first - bounds[doc], count, key)

    return docs.mapInArrow(run, WINDOWS)


def long_windows(docs: DataFrame, length: int) -> DataFrame:
    """Every window of ``length`` words in the ``runs`` that survived the level before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches):
            symbols, bounds = words(data, offsets)
            runs = part.column("runs")
            doc = np.repeat(np.arange(len(part)), runs.value_lengths().to_numpy(zero_copy_only=False))
            runs = runs.flatten()
            start, count = (runs.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            doc, start = np.repeat(doc, count), np.repeat(start, count) + _steps(count)
            begin = bounds[doc] + start
            key = Passages(symbols).digests(begin, begin + length)
            yield _rows(part, doc, start, np.ones(len(doc), np.int32), key)

    return docs.mapInArrow(run, WINDOWS)


def _steps(count: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def in_several_documents(windows: DataFrame) -> DataFrame:
    """Windows whose words occur in more than one document, with the smallest doc_id."""
    keys = (windows.groupBy("key").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
            .where("source < last").drop("last"))
    return windows.join(keys, "key").drop("key")


def remove_repeated_words(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove each word inside a window of ``length`` words that an earlier document has.

    Words are separated by ASCII white space.  A window counts as repeated if its words
    also start anywhere in a document with a smaller doc_id; the input is judged, not what
    is left.  Returns doc_id, n_words, n_removed and text (the kept words, joined by one
    space).

    A null text has no words.  Rows with the same doc_id are judged as one document's and
    never against each other; a row without doc_id keeps all its words and is no source.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    survivors = stage(in_several_documents(short_windows(texts, length)), "short-windows")
    runs = survivors.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs"))
    longer = stage(long_windows(texts.join(runs, ["doc_id", "version"]), length), "long-windows")
    repeated = in_several_documents(longer).where("source < doc_id")
    starts = stage(repeated.groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts")),
                   "repeated-words")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches):
            data = data.tobytes()
            total, removed, kept = [], [], []
            for row, repeats in enumerate(part.column("starts")):
                own = data[offsets[row]:offsets[row + 1]].split()
                total.append(len(own))
                if repeats.is_valid:
                    edge = np.zeros(len(own) + length + 1, np.int64)
                    begin = np.unique(repeats.values.to_numpy())
                    edge[begin] += 1
                    edge[begin + length] -= 1
                    own = [w for w, n in zip(own, np.cumsum(edge).tolist()) if not n]
                removed.append(total[-1] - len(own))
                kept.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    return texts.join(starts, ["doc_id", "version"], "left").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are gone."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return remove_repeated_words(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

"""Packing of tokenised documents into training sequences of one fixed width.

Documents are cut into full-width pieces and one shorter tail each.  Only the histogram
of piece lengths (at most ``width`` rows, however large the corpus) decides how tails
share sequences: lengths are placed longest first, each into the emptiest open sequence
that holds it.  The plan says which ranks of each length go where, so every piece finds
its place with a join on its length and rank.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.tokens import small_batches, text_encoder
from tillcast.session import new_run_dir

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "shard long, nth long")
PLAN = ("length long, first_rank long, last_rank long, skip long, part long, "
        "first_sequence long, offset long")
# Sequences of full-width pieces are numbered above those shared by tails.
FULL = 1 << 36


def tokenized_pieces(docs: DataFrame, tokenizer: str, width: int) -> DataFrame:
    """Pieces of at most ``width`` ids per document, each document ended by id 0.

    ``nth`` counts the earlier pieces of equal length in the same task (``shard``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        shard = TaskContext.get().partitionId()
        seen = np.zeros(width + 1, np.int64)
        for batch in small_batches(batches, "text", 8 << 20):
            ids, bounds = encode(batch.column("text"), 0)
            totals = np.diff(bounds)
            doc = np.repeat(np.arange(len(totals)), -(-totals // width))
            nth_piece = np.arange(len(doc)) - np.searchsorted(doc, doc)
            length = np.minimum(width, totals[doc] - width * nth_piece)
            # Pieces of one length are numbered in the order they come.
            order = np.argsort(length, kind="stable")
            by_length = length[order]
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.searchsorted(by_length, by_length) + seen[by_length]
            seen += np.bincount(length, minlength=width + 1)
            cuts = 4 * np.append(bounds[doc] + width * nth_piece, bounds[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(width * nth_piece), pa.array(length),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [
                     None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary()),
                 pa.array(totals[doc]), pa.array(np.full(len(doc), shard)), pa.array(nth)],
                [x.split()[0] for x in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def plan_sequences(histogram: dict[int, int], width: int, spare: float) -> list[tuple]:
    """Place all lengths of a histogram, longest first, into the emptiest open sequence.

    At most ``spare`` more sequences are opened than the ids need; once they are open, a
    piece that fits nowhere is cut to the largest gap and its rest is placed later.  Each
    row of the result places a range of ranks of one length: ``part`` ids after ``skip``
    go to consecutive sequences from ``first_sequence`` at ``offset``.
    """
    total = sum(length * n for length, n in histogram.items())
    allowed = math.ceil(total / width * (1 + spare))
    todo = [(-length, length, 0, n, 0) for length, n in histogram.items()]
    heapq.heapify(todo)
    gaps: list[tuple[int, int, int]] = []
    plan, opened = [], 0
    while todo:
        left, length, rank, n, skip = heapq.heappop(todo)
        left = -left
        if (not gaps or -gaps[0][0] < left) and opened < allowed:
            new = min(n, allowed - opened)
            heapq.heappush(gaps, (-width, opened, new))
            opened += new
        gap, first, sequences = heapq.heappop(gaps)
        gap = -gap
        k, part = min(n, sequences), min(left, gap)
        plan.append((length, rank, rank + k - 1, skip, part, first, width - gap))
        if part < left:
            heapq.heappush(todo, (part - left, length, rank, k, skip + part))
        if k < n:
            heapq.heappush(todo, (-left, length, rank + k, n - k, skip))
        if part < gap:
            heapq.heappush(gaps, (part - gap, first, k))
        if k < sequences:
            heapq.heappush(gaps, (-gap, first + k, sequences - k))
    return plan


def pack(docs: DataFrame, tokenizer: str, width: int = 1024, spare: float = 0.002) -> DataFrame:
    """Pack documents into sequences of at most ``width`` ids.

    Returns one row per piece: doc_id, start (ids of the document before it), length, ids
    (little-endian 32-bit), doc_tokens, sequence_id and offset in that sequence.  Sequences
    are filled without gaps; padding after them stays near ``spare``.

    A null or empty text is the closing id alone.  Rows with equal or null doc_id are
    packed as documents of their own.  Other columns are ignored; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "pieces")
    (tokenized_pieces(docs, tokenizer, width)
     .write.option("compression", "zstd").parquet(path))
    pieces = spark.read.parquet(path)
    tails = pieces.where(F.col("length") < width)

    counts = tails.groupBy("length", "shard").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"]
                 for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(histogram, width, spare), PLAN)
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1)
    before = counts.select("length", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0))
                           .alias("before"))

    ranked = tails.join(before, ["length", "shard"]).withColumn("rank", F.col("before") + F.col("nth"))
    # The plan has a few thousand rows at any corpus size: it grows with the width alone.
    placed = (ranked.join(F.broadcast(plan), "length")
              .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
              .select("doc_id", (F.col("start") + F.col("skip")).alias("start"),
                      F.col("part").alias("length"),
                      F.expr("substring(ids, int(4 * skip + 1), int(4 * part))").alias("ids"),
                      "doc_tokens",
                      (F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
                      .alias("sequence_id"), "offset"))
    full = (pieces.where(F.col("length") == width)
            .select("doc_id", "start", "length", "ids", "doc_tokens",
                    ((F.col("shard") + 1) * FULL + F.col("nth")).alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset")))
    return full.unionByName(placed)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    packed = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")

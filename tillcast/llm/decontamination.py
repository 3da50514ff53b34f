"""Search of training documents for passages of benchmark items.

The documents get a positional inverted index: for each segment of about a megabyte of
text, the word positions of every term that the benchmark uses.  A phrase is found by
intersecting the position lists of its terms, each shifted by the term's place in the
phrase, starting from the term that is rarest in the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.staging import stage
from tillcast.llm.symbols import LOWER, PUNCTUATION, text_blocks, words

SEGMENTS = ("segment long, doc_ids array<long>, n_words array<int>, terms array<int>, "
            "counts array<int>, positions binary")
MATCHES = "segment long, row int, hits array<int>, items array<long>, near array<long>"


@dataclass
class Phrases:
    """Windows of the benchmark items; unused places of short ones hold term -1."""

    terms: np.ndarray  # sorted word digests
    windows: np.ndarray  # term numbers, one row per window
    items: np.ndarray  # item_id of each window

    @classmethod
    def of(cls, items: pa.Table, length: int) -> Phrases:
        parts = [(np.zeros(0, np.uint64), np.zeros((0, length), np.int64), np.zeros(0, np.int64))]
        for part, data, offsets in text_blocks(items.combine_chunks().to_batches(), 1 << 40):
            symbols, bounds = words(LOWER[data], offsets, PUNCTUATION)
            terms, number = np.unique(symbols, return_inverse=True)
            size = np.diff(bounds)
            n = np.where(size > 0, np.maximum(size - length + 1, 1), 0)
            item = np.repeat(np.arange(len(n)), n)
            start = bounds[item] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            place = start[:, None] + np.arange(length)
            inside = place < bounds[item + 1][:, None]
            windows = np.where(inside, np.append(number, -1)[np.minimum(place, len(number))], -1)
            parts.append((terms, windows, part.column("item_id").to_numpy(zero_copy_only=False)[item]))
        return cls(*parts[-1])


def build_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Positional index of the given terms, one row per segment of documents.

    Between two documents one position stays empty, so no phrase crosses them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for part, data, offsets in text_blocks(batches):
            symbols, bounds = words(LOWER[data], offsets, PUNCTUATION)
            size = np.diff(bounds)
            position = np.arange(len(symbols)) + np.repeat(np.arange(len(size)), size)
            term = np.searchsorted(terms, symbols)
            known = np.append(terms, 0)[term] == symbols if len(terms) else np.zeros(len(term), bool)
            term, position = term[known], position[known]
            order = np.argsort(term, kind="stable")
            present, counts = np.unique(term, return_counts=True)
            yield pa.RecordBatch.from_pylist([{
                "segment": segment, "doc_ids": part.column("doc_id").to_pylist(),
                "n_words": size, "terms": present, "counts": counts,
                "positions": position[order].astype(np.int32).tobytes()}], schema=SCHEMA)
            segment += 1

    return docs.select("doc_id", "text").mapInArrow(run, SEGMENTS)


SCHEMA = pa.schema([
    ("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())),
    ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("positions", pa.binary())])


def find_phrases(index: DataFrame, phrases: Phrases, reach: int) -> DataFrame:
    """Documents with a phrase: hit word positions, items found, and items only near."""
    frequency = np.zeros(len(phrases.terms) + 1, np.int64)
    found = (index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
             .groupBy("t.terms").agg(F.sum("t.counts").alias("n")).toArrow())
    frequency[found.column("terms").to_numpy()] = found.column("n").to_numpy()
    frequency[-1] = np.iinfo(np.int64).max  # unused places come last
    rarest = np.argsort(frequency[phrases.windows], axis=1, kind="stable")
    # Phrases with a term that no document has need no search.
    possible = (frequency[phrases.windows] > 0).all(axis=1)
    windows, rarest, items = phrases.windows[possible], rarest[possible], phrases.items[possible]
    total = len(phrases.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                rows = search(segment)
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=MATCH_SCHEMA)

    def search(segment: dict) -> list[dict]:
        size = np.array(segment["n_words"]) + 1
        first = np.cumsum(size) - size
        positions = np.frombuffer(segment["positions"], np.int32)
        terms, count = np.array(segment["terms"], np.int64), np.zeros(total + 1, np.int64)
        count[terms] = segment["counts"]
        begin = np.cumsum(count) - count
        at = np.full(size.sum() + 2 * reach + windows.shape[1], -1, np.int64)
        at[positions + reach] = np.repeat(terms, count[terms])

        # Position lists of each window's rarest term, shifted to where the window starts.
        lead = windows[np.arange(len(windows)), rarest[:, 0]] if len(windows) else np.zeros(0, np.int64)
        n = count[lead]
        window = np.repeat(np.arange(len(lead)), n)
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        place = positions[begin[lead][window] + step].astype(np.int64)
        near_place, near_window = place, window
        start = place - rarest[window, 0]
        keep = start >= 0
        start, window = start[keep], window[keep]
        for k in range(1, windows.shape[1]):
            offset = rarest[window, k]
            term = windows[window, offset]
            keep = (term < 0) | (at[start + offset + reach] == term)
            start, window = start[keep], window[keep]

        for k in (1, 2) if windows.shape[1] > 2 else ():
            term = windows[near_window, rarest[near_window, k]]
            keep = np.zeros(len(term), bool)
            for shift in range(-reach, reach + 1):
                keep |= at[near_place + reach + shift] == term
            keep &= term >= 0
            near_place, near_window = near_place[keep], near_window[keep]

        hits: dict[int, list] = {}
        doc = np.searchsorted(first, start, "right") - 1
        length = (windows[window] >= 0).sum(axis=1)
        for row, begins, w, long in zip(doc.tolist(), (start - first[doc]).tolist(), window, length.tolist()):
            words_hit, found_items, _ = hits.setdefault(row, (set(), set(), set()))
            words_hit.update(range(begins, begins + long))
            found_items.add(int(items[w]))
        doc = np.searchsorted(first, near_place, "right") - 1
        for row, item in set(zip(doc.tolist(), items[near_window].tolist())):
            if item not in hits.setdefault(row, (set(), set(), set()))[1]:
                hits[row][2].add(item)
        return [{"segment": segment["segment"], "row": row, "hits": sorted(h), "items": sorted(i),
                 "near": sorted(x)} for row, (h, i, x) in hits.items()]

    return index.mapInArrow(run, MATCHES)


MATCH_SCHEMA = pa.schema([
    ("segment", pa.int64()), ("row", pa.int32()), ("hits", pa.list_(pa.int32())),
    ("items", pa.list_(pa.int64())), ("near", pa.list_(pa.int64()))])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, length: int = 10, reach: int = 12,
                        block_bytes: int = 32 << 20) -> DataFrame:
    """Find every phrase of ``length`` benchmark words in every document.

    Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.  An item
    with fewer words is one phrase.  Returns per document: doc_id, n_words, hits (positions
    of words inside a phrase), items (item_ids with a phrase there) and near (other items
    with a phrase whose three rarest words lie within ``reach`` words of the rarest).

    The benchmark is searched in blocks of about ``block_bytes``, so it may be of any size.
    Null texts have no words; items without an item_id are skipped; every row of documents
    gives a row, also those with equal or null doc_id.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    if blocks > 1:  # segments are numbered by how the table is read, which must not change
        docs = stage(docs.select("doc_id", "text"), "documents")
    found, every = None, None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        phrases = Phrases.of(block.toArrow(), length)
        index = stage(build_index(docs, phrases.terms), "index")
        if every is None:
            every = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words"))
                                 .alias("row", "doc"))
        matches = find_phrases(index, phrases, reach)
        found = matches if found is None else found.unionByName(matches)
    union = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    per_document = found.groupBy("segment", "row").agg(union("hits"), union("items"), union("near"))
    none = lambda c: F.coalesce(c, F.array().cast(dict(found.dtypes)[c])).alias(c)
    return every.join(per_document, ["segment", "row"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").cast("long").alias("n_words"),
        none("hits"), none("items"), F.array_except(none("near"), none("items")).alias("near"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in a benchmark phrase, and of which items."""
    found = find_benchmark_text(spark.read.parquet(f"{root}/documents.parquet"),
                                spark.read.parquet(f"{root}/benchmark.parquet"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near"))

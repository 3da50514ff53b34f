"""Document fingerprints from the moderately common words of a text.

A lexicon keeps the words found in a chosen share of all documents: words nearly every
text has say nothing, and very rare ones are mostly noise.  A fingerprint hashes the
distinct lexicon words of a text once for each of many random subsets of the lexicon.  An
edit changes the hashes of the subsets that hold an edited word and leaves the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.symbols import LOWER, MULTIPLIER, PUNCTUATION, mix, text_blocks, words

SUBSETS = 64
# Subset s holds a share 2^(-s/6) of the lexicon: long texts tell apart by the small ones.
SHARES = 2.0 ** (-np.arange(SUBSETS) / 6)
COMPARED = 8
TERM_BITS = 44
DIGITS = 8


def distinct_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct words of each document: document number and word digest."""
    symbols, bounds = words(LOWER[data], offsets, PUNCTUATION)
    doc = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    pairs = np.unique((doc << np.uint64(TERM_BITS)) | (symbols >> np.uint64(64 - TERM_BITS)))
    return (pairs >> np.uint64(TERM_BITS)).astype(np.int64), pairs & np.uint64((1 << TERM_BITS) - 1)


def lexicon(docs: DataFrame, rarest: float, commonest: float) -> np.ndarray:
    """Digests of the words whose share of all documents lies in the given band.

    Counts cover every document.  The result has at most (distinct words per document) /
    ``rarest`` entries at any corpus size, so it can be sent to every task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part, data, offsets in text_blocks(batches):
            held.append(distinct_terms(data, offsets)[1])
            size += len(held[-1])
            if size > 2_000_000:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        term, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], ["term", "n"])

    total = docs.count()
    found = (docs.select("text").mapInArrow(run, "term long, n long")
             .groupBy("term").agg(F.sum("n").alias("n"))
             .where(F.col("n").between(rarest * total, commonest * total)).select("term"))
    return np.sort(found.toArrow().column("term").to_numpy().astype(np.uint64))


def fingerprints(data: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> np.ndarray:
    """One row of 32-bit subset hashes per document; 0 where a subset has no word of it.

    A text without lexicon words is judged by all of its words.
    """
    doc, term = distinct_terms(data, offsets)
    listed = np.zeros(len(term), bool)
    if len(known):
        listed = known[np.searchsorted(known, term).clip(max=len(known) - 1)] == term
    some = np.zeros(len(offsets), bool)
    some[doc[listed]] = True
    doc, term = doc[listed | ~some[doc]], term[listed | ~some[doc]]
    out = np.zeros((len(offsets) - 1, SUBSETS), np.uint32)
    if len(doc):
        base = mix(term * np.uint64(MULTIPLIER))
        for s, share in enumerate(SHARES):
            drawn = mix(base + np.uint64(s))
            inside = drawn <= np.uint64(min(share * 2.0 ** 64, 2.0 ** 64 - 2048))
            own, value = doc[inside], mix(drawn[inside])
            if len(own):
                first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                out[own[first], s] = (np.add.reduceat(value, first) >> np.uint64(32)) | np.uint64(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hashes in the smallest subsets that hold a word of either text."""
    either = ((a != 0) | (b != 0))[:, ::-1]
    used = either & (np.cumsum(either, axis=1) <= COMPARED)
    n = used.sum(axis=1)
    equal = (used & (a == b)[:, ::-1]).sum(axis=1)
    return np.where(n > 0, equal / np.maximum(n, 1), 1.0)


def as_text(prints: np.ndarray) -> list[str]:
    """Hexadecimal digits, subset by subset."""
    return [row.astype(">u4").tobytes().hex() for row in prints]


def _texts(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [v.encode() for v in values]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def fingerprint_documents(docs: DataFrame, rarest: float = 0.0005, commonest: float = 0.1) -> DataFrame:
    """Fingerprint of every text, as ``fingerprint`` beside the input's columns doc_id and text.

    A null text counts as empty and has a fingerprint of zeros.  Equal texts have equal
    fingerprints; every row is kept.
    """
    known = lexicon(docs, rarest, commonest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches):
            yield part.append_column("fingerprint", pa.array(
                as_text(fingerprints(data, offsets, known)), pa.string()))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, fingerprint string")


def neighbour_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Documents in ranges of descending doc_id, each followed by the first one of the next.

    The added row of a range has ``added`` set; the last range gets the very first document.
    """
    quantiles = [i / blocks for i in range(1, blocks)]
    edges = -np.array(sorted(set(docs.approxQuantile("doc_id", quantiles, 0.2 / blocks)), reverse=True))

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        found = np.searchsorted(edges, -ids.to_numpy(np.float64, na_value=np.nan))
        return pd.Series(np.where(ids.isna(), len(edges) + 1, found))

    own = docs.select("doc_id", "text", block_of("doc_id").alias("block"), F.lit(False).alias("added"))
    # One row per range, so the window over them and the broadcast stay small.
    heads = (docs.select("doc_id", block_of("doc_id").alias("range"))
             .groupBy("range").agg(F.max("doc_id").alias("head")))
    in_order = Window.partitionBy(F.lit(0)).orderBy("range")
    everywhere = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("head", F.coalesce(F.lag("range").over(in_order), F.last("range").over(everywhere))
                         .alias("block"))
    added = (docs.select("doc_id", "text")
             .join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head")))
             .groupBy("block").agg(F.max(F.struct("doc_id", "text")).alias("head"))
             .select("head.doc_id", "head.text", "block", F.lit(True).alias("added")))
    return own.unionByName(added)


def edited_fingerprints(docs: DataFrame, rarest: float = 0.0005, commonest: float = 0.1,
                        blocks: int | None = None) -> DataFrame:
    """How a fingerprint withstands an edit of the last third of its text.

    The third is replaced by the start of the next document in descending doc_id; the last
    document is followed by the first.  Returns doc_id, n_chars, edited (the text after the
    edit), both fingerprints, and the likeness of a text's fingerprint to that of its edited
    text (near_edited) and of the next document (near_next).

    A null text counts as empty.  Rows of equal doc_id follow each other by descending text,
    rows without one come last.  A single row is its own neighbour.
    """
    known = lexicon(docs, rarest, commonest)
    spark = docs.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in ("block", "doc_id", "added")),
                           batch.column("text")):
                held.append((*row[:3], row[3].as_py() or ""))
                size += len(held[-1][3])
                if size > 1 << 20 and len(held) > 1:
                    yield judged(held)
                    held, size = held[-1:], len(held[-1][3])
        if len(held) > 1:
            yield judged(held)

    def judged(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[3] for r in rows]
        edited = [a[:len(a) - len(a) // 3] + b[:len(a) // 3] for a, b in zip(texts, texts[1:])]
        prints = fingerprints(*_texts(texts), known)
        after = fingerprints(*_texts(edited), known)
        whole = pa.array([not r[2] for r in rows[:-1]])
        return pa.RecordBatch.from_arrays(
            [pa.array([r[1] for r in rows[:-1]], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
             pa.array(edited, pa.string()), pa.array(as_text(prints[:-1]), pa.string()),
             pa.array(as_text(after), pa.string()), pa.array(likeness(prints[:-1], after)),
             pa.array(likeness(prints[:-1], prints[1:]))],
            ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited",
             "near_next"]).filter(whole)

    ordered = (neighbour_blocks(docs, blocks).repartition(blocks, "block")
               .sortWithinPartitions("block", "added", F.desc_nulls_last("doc_id"), F.desc("text")))
    return ordered.mapInArrow(run, "doc_id long, n_chars long, edited string, fingerprint string, "
                                   "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, with its likeness after an edit and to its neighbour."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return edited_fingerprints(docs).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", "near_edited", "near_next")

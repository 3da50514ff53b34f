"""Near duplicates by weighted similarity of their word shingles.

A text is a bag of five-word shingles; two texts are alike if their bags overlap enough
(the weighted Jaccard similarity: common occurrences over all occurrences).  BagMinHash
signatures collide with just that probability.  Equal bands of signature values propose
pairs, each pair is verified on the bags, and verified links make the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.components import components
from tillcast.llm.staging import stage
from tillcast.llm.symbols import LOWER, MULTIPLIER, PUNCTUATION, Passages, mix, text_blocks, text_bytes, words

SHINGLE = 5
# 32 bands of 4 values: a pair of similarity 0.8 shares no band once in 20 million times.
BANDS, ROWS = 32, 4
VALUES = BANDS * ROWS
DIGEST_BITS = 44
BLOCK_BYTES = 1 << 20


def shingle_bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts.

    A shingle is one number: the number of its text above ``DIGEST_BITS`` bits of digest.
    The last array has a digest of all words of each text, 0 without words.  A text of
    fewer than five words is one shingle.
    """
    symbols, bounds = words(LOWER[data], offsets, PUNCTUATION)
    passages, size = Passages(symbols), np.diff(bounds)
    n = np.where(size > 0, np.maximum(size - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    start = bounds[text] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    digest = passages.digests(start, np.minimum(start + SHINGLE, bounds[text + 1]))
    bags, count = np.unique((text.astype(np.uint64) << np.uint64(DIGEST_BITS))
                            | (digest >> np.uint64(64 - DIGEST_BITS)), return_counts=True)
    return bags, count, np.where(size > 0, passages.digests(bounds[:-1], bounds[1:]), np.uint64(0))


def text_of(bags: np.ndarray) -> np.ndarray:
    return (bags >> np.uint64(DIGEST_BITS)).astype(np.int64)


def bag_minhash(bags: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """Signatures of bags: the earliest random point of each value's share of the bag.

    Every shingle owns a Poisson process over the weight levels 0-1, 1-2, 2-4, 4-8 and so
    on.  Points above the shingle's count do not belong to the bag.  A range of levels
    yields its first point at once and is then halved, so high counts cost little more than
    low ones; a process ends when its next point comes later than all values found so far.
    """
    octaves = np.ceil(np.log2(count)).astype(np.int64) + 1
    row = np.repeat(np.arange(len(count)), octaves)
    octave = np.arange(len(row)) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    text, count = text_of(bags)[row], count[row]
    width = 1 << np.maximum(octave - 1, 0)
    low = np.where(octave > 0, width, 0)
    digest = bags[row] & np.uint64((1 << DIGEST_BITS) - 1)
    key = mix((digest << np.uint64(64 - DIGEST_BITS)) + octave.astype(np.uint64))
    time, slot = _next_point(np.zeros(len(key)), width, key)

    found = np.full((texts, VALUES), np.inf)
    while len(text):
        inside = low + width <= count
        np.minimum.at(found, (text[inside], slot[inside]), time[inside])
        going = time < found.max(axis=1)[text]
        text, count, low, width, key, time, slot = (
            x[going] for x in (text, count, low, width, key, time, slot))
        wide = width > 1
        # One half of a wide range keeps the point; the other half gets a later one.
        half = width[wide] // 2
        side = (key[wide] >> np.uint64(40) & np.uint64(1)).astype(np.int64)
        other_key = mix(key[wide] + np.uint64(3))
        other_time, other_slot = _next_point(time[wide], half, other_key)
        next_key = mix(key[~wide] + np.uint64(1))
        next_time, next_slot = _next_point(time[~wide], width[~wide], next_key)
        text = np.concatenate([text[~wide], text[wide], text[wide]])
        count = np.concatenate([count[~wide], count[wide], count[wide]])
        low = np.concatenate([low[~wide], low[wide] + side * half, low[wide] + (1 - side) * half])
        key = np.concatenate([next_key, mix(key[wide] + np.uint64(2)), other_key])
        time = np.concatenate([next_time, time[wide], other_time])
        slot = np.concatenate([next_slot, slot[wide], other_slot])
        width = np.concatenate([width[~wide], half, half])
        below = low < count
        text, count, low, width, key, time, slot = (
            x[below] for x in (text, count, low, width, key, time, slot))
    return found


def _next_point(time: np.ndarray, rate: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    drawn = mix(key + np.uint64(MULTIPLIER))
    uniform = ((drawn >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53
    return time - np.log(uniform) / rate, (mix(drawn) >> np.uint64(32)).astype(np.int64) % VALUES


def signatures(docs: DataFrame) -> DataFrame:
    """Content digest and band keys of every document; both null for a text without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches):
            bags, count, content = shingle_bags(data, offsets)
            values = bag_minhash(bags, count, len(part)).view(np.uint64).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for k in range(ROWS):
                keys = mix(keys * np.uint64(MULTIPLIER) + values[:, :, k])
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("version"), pa.array(content.view(np.int64), mask=content == 0),
                 bands], ["doc_id", "version", "content", "bands"])

    return docs.mapInArrow(run, "doc_id long, version long, content long, bands array<long>")


def measured_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The similarity of each pair (a, b) of contents, from their bags."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = sum(np.diff(text_bytes(batch.column(k))[1]) for k in ("text_a", "text_b"))
            edges = np.flatnonzero(np.diff(np.cumsum(size) >> 20)) + 1
            for part in np.split(np.arange(len(batch)), edges) if len(batch) else ():
                part = batch.slice(part[0], len(part))
                yield part.select(["a", "b"]).append_column("similarity", pa.array(
                    overlap(part.column("text_a"), part.column("text_b"))))

    side = lambda k: texts.select(F.col("content").alias(k), F.col("text").alias(f"text_{k}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a long, b long, similarity double")


def overlap(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle bags of each pair of texts."""
    sides = []
    for column in (a, b):
        data, offsets = text_bytes(column)
        sides.append(shingle_bags(data[offsets[0]:offsets[-1]], offsets - offsets[0])[:2])
    (bags_a, count_a), (bags_b, count_b) = sides
    total = sum(np.bincount(text_of(bags), count, len(a)) for bags, count in sides)
    both, in_a, in_b = np.intersect1d(bags_a, bags_b, assume_unique=True, return_indices=True)
    common = np.bincount(text_of(both), np.minimum(count_a[in_a], count_b[in_b]), len(a))
    return common / np.maximum(total - common, 1)


def compared_families(classes: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between classes whose texts share a band, from a comparison of whole families.

    A family is what such bands connect.  Its texts are dealt into blocks of about
    ``BLOCK_BYTES``; each pair of blocks is one small group.  Only links that join two
    classes are returned, so there are fewer than texts in each group.
    """
    mixed = classes.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"),
                                        F.min("content").alias("a")).where("low < high").select("band", "a")
    mixed = stage(classes.join(mixed, "band").select("content", "class", "a").distinct(), "mixed-bands")
    families = components(mixed.select("a", F.col("content").alias("b"))).toDF("content", "family")
    members = mixed.select("content", "class").distinct().join(families, "content").join(texts, "content")
    size = members.groupBy("family").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).alias("blocks"))
    block = F.pmod(F.xxhash64("content"), F.greatest("blocks", F.lit(1)))
    groups = (members.join(size, "family").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
              .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "content", "class", "text"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        data, offsets = text_bytes(table.column("text").combine_chunks())
        bags, count, _ = shingle_bags(data[offsets[0]:offsets[-1]], offsets - offsets[0])
        text, digest = text_of(bags), bags & np.uint64((1 << DIGEST_BITS) - 1)
        total = np.bincount(text, count, len(table))
        order = np.argsort(digest, kind="stable")
        begin = np.searchsorted(digest[order], digest, "left")
        n = np.searchsorted(digest[order], digest, "right") - begin
        owner, times = text[order], count[order]
        group = np.unique(table.column("class").to_numpy(), return_inverse=True)[1]
        bounds, links = np.searchsorted(text, np.arange(len(table) + 1)), []
        for row in range(len(table)):
            own = slice(bounds[row], bounds[row + 1])
            at = np.repeat(begin[own] - np.cumsum(n[own]) + n[own], n[own]) + np.arange(n[own].sum())
            common = np.bincount(owner[at], np.minimum(times[at], np.repeat(count[own], n[own])), len(table))
            alike = common >= least * (total + total[row] - common)
            for other in np.flatnonzero(alike & (group != group[row])):
                if group[other] != group[row]:
                    links.append((row, other))
                    group[group == group[other]] = group[row]
        content = table.column("content").to_numpy()
        pair = content[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"a": pair[:, 0], "b": pair[:, 1]})

    return groups.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Class of near duplicates of every document, as doc_id and class_id (its smallest doc_id).

    Documents of a class are connected by pairs whose bags of five-word shingles overlap by
    ``least``; case and punctuation do not count.  Copies with the same words are one text
    for the search.

    Each text is first compared with the one in most company among those it shares a band
    with, which joins most copies by one comparison each.  Texts that share a band but were
    not joined that way are compared with all of their family, in blocks, so no link is lost.

    A text without words (also null) is a class of its own.  Rows of equal doc_id are judged
    by their texts; a row without doc_id gets the class of its copies or relatives, or null.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    signed = stage(signatures(docs), "signatures")
    contents = signed.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    bands = contents.select("content", F.explode("bands").alias("band"))
    busy = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    bands = stage(bands.join(busy, "band"), "bands")

    # One row per text with the texts themselves, for those that share a band at all.
    wanted = (signed.join(bands.select("content").distinct(), "content").groupBy("content")
              .agg(F.min(F.struct("version", "doc_id")).alias("row"))
              .select("content", "row.version", F.col("row.doc_id").alias("source")))
    texts = stage(docs.join(wanted, (docs.version == wanted.version) & docs.doc_id.eqNullSafe(wanted.source))
                  .groupBy("content").agg(F.first("text").alias("text")), "texts")

    company = bands.groupBy("content").agg(F.sum("n").alias("mates")).select(
        "content", F.struct("mates", "content").alias("company"))
    ranked = bands.join(company, "content")
    best = ranked.groupBy("band").agg(F.max("company").alias("best"))
    pivots = ranked.join(best, "band").groupBy("content").agg(F.max("best").alias("best"))
    pairs = pivots.select(F.col("content").alias("a"), F.col("best.content").alias("b"))
    measured = stage(measured_pairs(pairs, texts), "pivots")
    links = measured.where(F.col("similarity") >= least).select("a", "b")
    joined = links.groupBy(F.col("a").alias("content")).agg(F.min("b").alias("class"))
    pivot = F.coalesce("class", "content").alias("class")
    classes = bands.join(joined, "content", "left").select("band", "content", pivot)
    rest = stage(compared_families(classes, texts, least), "family-links")
    classes = components(links.unionByName(rest)).withColumnRenamed("node", "content")

    classes = contents.select("content", "first").join(classes, "content", "left").withColumn(
        "component", F.coalesce("component", "content"))
    named = classes.groupBy("component").agg(F.min("first").alias("class_id"))
    named = classes.join(named, "component").select("content", "class_id")
    return signed.select("doc_id", "content").join(named, "content", "left").select(
        "doc_id", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))

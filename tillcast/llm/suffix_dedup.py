"""Removal of byte strings that occur earlier in the corpus, by sorted suffixes.

Every string of the wanted length has an anchor, a short piece chosen by content.  Only
around anchors that occur more than once can there be a repeat, so only the text there is
cut out and brought together by anchor.  It fills shards of bounded size; each shard gets
a suffix array and the common prefixes of neighbours in it, which show the repeats.  Where
the strings of one anchor run over into another shard, they are searched in those before.
Anchors with text for many shards do without them: the digests of their strings are grouped,
so they spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.staging import stage
from tillcast.llm.symbols import BYTE_SYMBOLS, Passages, anchor_runs, text_blocks

ANCHOR = 32
SHARD_BYTES = 1 << 17
# Distinct text around one anchor that a single task searches.
ANCHOR_BYTES = 1 << 22
# Blocks of this size keep the arrays of a task in the processor's cache.
BLOCK_BYTES = 1 << 17


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of up to two million bytes in sorted order.

    Larsson-Sadakane refinement: suffixes are grouped by their first bytes.  Groups not yet
    single are split by the group of the suffix that starts where the compared bytes end,
    which doubles the compared length each time.
    """
    n, width = len(text), 4
    bits = np.uint64(21)
    low = np.uint64((1 << 21) - 1)
    key = np.zeros(n, np.uint64)
    symbols = np.append(text.astype(np.uint64) + np.uint64(1), np.zeros(width, np.uint64))
    for k in range(width):
        key = (key << np.uint64(9)) | symbols[k:k + n]
    slots, order = np.arange(n), np.arange(n)
    group = np.zeros(n + 1, np.uint64)  # 0 stands for the end of the text
    while len(slots):
        packed = np.sort((key << bits) | (order[slots] if width > 4 else slots).astype(np.uint64))
        members, key = (packed & low).astype(np.int64), packed >> bits
        order[slots] = members
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.diff(np.append(first, len(slots)))
        group[members] = np.repeat(slots[first], size) + 1
        shared = np.repeat(size > 1, size)
        slots, members = slots[shared], members[shared]
        key = (group[members] << bits) | group[np.minimum(members + width, n)]
        width *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix shares with the one before it in the order.

    Kasai's rule: a suffix shares at most one byte less than the suffix one byte earlier in
    the text did.  Stretches of the text are followed side by side, one step at a time.
    """
    n = len(text)
    before = np.full(n + 1, n, np.int64)
    before[order[1:]] = order[:-1]
    # Past the end the two sides hold different values, so nothing matches there.
    side, other_side = (np.append(text.astype(np.int16), np.full(most + 1, end, np.int16)) for end in (-1, -2))
    at = np.arange(0, n, 96)
    stop, other, length = np.minimum(at + 96, n), before[at], np.zeros(len(at), np.int64)
    out = np.zeros(n, np.int64)
    while len(at):
        same = (side[at + length] == other_side[other + length]) & (length < most)
        length += same
        done = np.flatnonzero(~same)
        now, shared = at[done], length[done]
        out[now] = shared
        length[done] = np.maximum(shared - 1, 0)
        at[done], other[done] = now + 1, before[now + 1]
        if (now + 1 == stop[done]).any():
            going = at < stop
            at, stop, other, length = at[going], stop[going], other[going], length[going]
    return out[order]


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each of the sorted ``starts`` also begin at an earlier one."""
    order = suffix_array(text)
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    equal = common_prefixes(text, order, length) >= length
    first = np.flatnonzero(~equal)
    least = np.minimum.reduceat(np.where(wanted[order], order, len(text)), first)
    earliest = np.zeros(len(text), np.int64)
    earliest[order] = np.repeat(least, np.diff(np.append(first, len(order))))
    return earliest[starts] < starts


RUNS = "doc_id long, version long, start int, windows int, key long"
STRINGS = "key long, string binary, doc_id long, version long, start int, windows int"


def anchored_runs(texts: DataFrame, length: int) -> DataFrame:
    """Anchors of all strings of ``length`` bytes; a run of strings that share one is a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches, BLOCK_BYTES):
            first, count, key = anchor_runs(BYTE_SYMBOLS[data], offsets, min(ANCHOR, length), length)
            doc = np.searchsorted(offsets, first, "right") - 1
            take = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(take), part.column("version").take(take),
                 pa.array((first - offsets[doc]).astype(np.int32)), pa.array(count.astype(np.int32)),
                 pa.array(key.view(np.int64))], ["doc_id", "version", "start", "windows", "key"])

    return texts.mapInArrow(run, RUNS)


def cut_strings(texts: DataFrame, length: int) -> DataFrame:
    """The text that the strings of each run cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches, BLOCK_BYTES):
            runs = part.column("runs")
            doc = np.repeat(np.arange(len(part)), runs.value_lengths().to_numpy(zero_copy_only=False))
            key, start, windows = (runs.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
            size = windows + np.int64(length - 1)
            ends = np.cumsum(size)
            held = data[np.repeat(offsets[doc] + start - ends + size, size) + np.arange(size.sum())]
            cut = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(
                np.append(0, ends).astype(np.int32)), pa.py_buffer(held)])
            take = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), cut, part.column("doc_id").take(take), part.column("version").take(take),
                 pa.array(start), pa.array(windows)],
                ["key", "string", "doc_id", "version", "start", "windows"])

    return texts.mapInArrow(run, STRINGS)


def windows_of(strings: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all strings, and of each window in them: its string, its offset there and its start."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    text = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    count = np.diff(offsets) - length + 1
    row = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return text, row, inside, (offsets - offsets[0])[row] + inside


def search_shards(strings: DataFrame, length: int) -> DataFrame:
    """Which windows of each distinct string begin in an earlier string of its anchor.

    Rows come sorted by anchor and first occurrence.  ``repeats`` holds the offsets of the
    repeated windows in the string.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = (None, np.zeros(0, np.uint64))
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                held.append(batch.slice(at, 500))
                size += held[-1].column("string").nbytes
                if size > SHARD_BYTES:
                    out, known = search(held, known)
                    yield out
                    held, size = [], 0
        if held:
            yield search(held, known)[0]

    def search(held: list[pa.RecordBatch], known: tuple) -> tuple[pa.RecordBatch, tuple]:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column("key").to_numpy()
        text, row, inside, starts = windows_of(table.column("string").combine_chunks(), length)
        repeated = repeated_starts(text, starts, length)

        # An anchor whose strings began in earlier shards: search those too.
        passages = Passages(BYTE_SYMBOLS[text])
        if known[0] == keys[0]:
            mine = np.flatnonzero(keys[row] == keys[0])
            digest = passages.digests(starts[mine], starts[mine] + length)
            at = np.searchsorted(known[1], digest).clip(max=len(known[1]) - 1)
            repeated[mine] |= known[1][at] == digest
        last = np.flatnonzero(keys[row] == keys[-1])
        digest = passages.digests(starts[last], starts[last] + length)
        known = (keys[-1], np.union1d(known[1], digest) if known[0] == keys[-1] else np.unique(digest))

        n = np.bincount(row[repeated], minlength=len(table))
        repeats = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()),
                                           pa.array(inside[repeated], pa.int32()))
        return pa.RecordBatch.from_arrays(
            [table.column(k).combine_chunks() for k in ("key", "digest", "first")] + [repeats],
            ["key", "digest", "first", "repeats"]), known

    return strings.mapInArrow(run, "key long, digest long, first struct<doc_id:long,start:int>, repeats array<int>")


def search_windows(strings: DataFrame, length: int) -> DataFrame:
    """The same as ``search_shards``, by a digest of each window, for anchors with very much text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                text, row, inside, starts = windows_of(part.column("string"), length)
                window = Passages(BYTE_SYMBOLS[text]).digests(starts, starts + length)
                doc_id, start = part.column("first").flatten()
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(take), pa.array(window.view(np.int64)), part.column("digest").take(take),
                     pa.array(inside.astype(np.int32)), doc_id.take(take),
                     pa.array((start.to_numpy()[row] + inside).astype(np.int32))],
                    ["key", "window", "digest", "inside", "doc_id", "start"])

    strings = stage(strings, "common-anchors")
    windows = strings.mapInArrow(run, "key long, window long, digest long, inside int, doc_id long, start int")
    place = F.struct("doc_id", "start")
    several = stage(windows.groupBy("key", "window").agg(F.count("*").alias("n"), F.min(place).alias("earliest"))
                    .where("n > 1").drop("n"), "repeated-windows")
    repeats = (windows.join(several, ["key", "window"]).where(place > F.col("earliest"))
               .groupBy("key", "digest").agg(F.collect_list("inside").alias("repeats")))
    return strings.drop("string").join(repeats, ["key", "digest"], "left").select(
        "key", "digest", "first", F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats"))


def remove_repeated_bytes(docs: DataFrame, length: int = 100, carry: Sequence[str] = (),
                          whole_characters: bool = False) -> DataFrame:
    """Remove each byte inside a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id or further up in the same one; the
    input is judged, not what is left, and strings never cross documents.  Returns doc_id,
    n_bytes, n_removed, n_spans (unbroken stretches removed), kept (the bytes left) and
    carried, a struct of the columns named in ``carry``.  With ``whole_characters`` the rest of
    a character goes too where only some of its bytes are repeated.

    A null text is empty.  Rows with the same doc_id are judged by the place in their text,
    so equal rows keep the same.  A row without doc_id keeps everything and is no source.
    """
    carried = F.struct(F.lit(None).cast("int").alias("none"), *carry)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"), carried.alias("carried"))
    runs = anchored_runs(texts.drop("carried").where("doc_id is not null"), length)
    several = runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    shared = stage(runs.join(several, "key"), "shared-anchors")
    per_document = shared.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("key", "start", "windows")).alias("runs"))
    strings = stage(cut_strings(texts.drop("carried").join(per_document, ["doc_id", "version"]), length)
                    .withColumn("digest", F.xxhash64("string")), "shared-strings")

    common = stage(strings.groupBy("key", "digest").agg(F.max("windows").alias("windows"))
                   .groupBy("key").agg(F.sum(F.col("windows") + length - 1).alias("n_bytes"))
                   .where(F.col("n_bytes") > ANCHOR_BYTES).select("key"), "common-keys")

    def distinct(how: str) -> DataFrame:
        return strings.join(common, "key", how).groupBy("key", "digest", "string").agg(
            F.min(F.struct("doc_id", "start")).alias("first"))

    rare = distinct("left_anti").repartition("key").sortWithinPartitions("key", "first")
    searched = stage(search_shards(rare, length).unionByName(search_windows(distinct("left_semi"), length)),
                     "searched-strings")
    # The first occurrence of a string loses its repeated windows, every later one loses all.
    is_first = F.struct("doc_id", "start") == F.col("first")
    lost = (strings.drop("string").join(searched, ["key", "digest"])
            .select("doc_id", "version", F.when(is_first, F.transform("repeats", lambda x: F.struct(
                (F.col("start") + x).alias("start"), F.lit(1).alias("windows"))))
                .otherwise(F.array(F.struct("start", "windows"))).alias("lost"))
            .where(F.size("lost") > 0)
            .groupBy("doc_id", "version").agg(F.flatten(F.collect_list("lost")).alias("lost")))
    lost = stage(lost, "repeated-strings")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches, BLOCK_BYTES):
            removed, spans, kept = [], [], []
            for row, runs in enumerate(part.column("lost")):
                own = data[offsets[row]:offsets[row + 1]]
                gone = np.zeros(len(own), bool)
                if runs.is_valid:
                    start, windows = (runs.values.field(k).to_numpy() for k in (0, 1))
                    edge = np.zeros(len(own) + 1, np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + windows + length - 1, -1)
                    gone = np.cumsum(edge)[:-1] > 0
                    if whole_characters:
                        character = np.cumsum((own & 0xC0) != 0x80)
                        gone = (np.bincount(character, gone) > 0)[character]
                    own = own[~gone]
                removed.append(int(gone.sum()))
                spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                kept.append(own.tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary()), part.column("carried")],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "carried"])

    return texts.join(lost, ["doc_id", "version"], "left").mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, "
              f"carried {dict(texts.dtypes)['carried']}")


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps once strings that occur earlier are gone."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

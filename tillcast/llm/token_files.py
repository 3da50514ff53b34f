"""Token ids of a corpus as compressed files in document order, with access to single documents.

A folder of token files holds three Parquet tables:

* ``blocks``: runs of consecutive documents.  ``frames`` joins one zstandard frame per
  document; ``doc_ids``, ``offsets`` and ``tokens`` say whose ids lie where in it.
* ``parts``: where the ids of each part of the corpus start among all ids.
* ``dictionary``: the compression dictionary that all frames share, by its SHA-256.

Ids are stored as little-endian integers of two bytes where the vocabulary allows it, else four.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.staging import parts_of
from tillcast.llm.tokens import small_batches, text_encoder
from tillcast.session import new_run_dir

BLOCKS = ("part int, block int, before long, n_tokens long, first_doc long, last_doc long, "
          "width int, dictionary string, doc_ids array<long>, offsets array<int>, tokens array<long>, "
          "frames binary")
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
# Longer documents hardly gain from a shared dictionary, so it learns from shorter ones.
SHORT = 4096


def id_width(tokenizer: str, end: int) -> int:
    """Bytes that hold any id of the tokenizer, and the closing one."""
    return 2 if max(text_encoder(tokenizer).model.get_vocab_size(), end + 1) <= 1 << 16 else 4


def train_dictionary(docs: DataFrame, tokenizer: str, end: int, sample: int, size: int) -> bytes:
    """A compression dictionary of at most ``size`` bytes from the ids of about ``sample`` short documents."""
    short = docs.where(F.octet_length("text") <= SHORT).select("text")
    chosen = short.sample(min(1.0, sample / max(1, short.count())), seed=1)
    texts = pa.array([r["text"] for r in chosen.collect()], pa.string())
    ids, bounds = text_encoder(tokenizer)(texts, end)
    ids = ids.astype(f"<u{id_width(tokenizer, end)}")
    samples = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:  # too few samples to learn from: they serve as they are
        return b"".join(samples)[-size:]


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end: int, sample: int = 4000,
                      dictionary_size: int = 64 << 10, block: int = 1 << 20) -> None:
    """Write the ids of all documents to the new folder ``path``, in ascending doc_id.

    Each document ends with the id ``end``; a null or empty text has that id alone.  Rows of
    equal doc_id stay documents of their own, and rows without one come last.  The
    dictionary is learnt from about ``sample`` documents.  Columns other than doc_id and
    text are ignored.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer, end, sample, dictionary_size)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "sha256 string, content binary").write.parquet(f"{path}/dictionary")
    width = id_width(tokenizer, end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        compress = zstandard.ZstdCompressor(level=3, dict_data=_shared(dictionary)).compress
        docs, frames, tokens, size, before, number = [], [], [], 0, 0, 0

        def written() -> pa.RecordBatch:
            known = [d for d in docs if d is not None]
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            row = (part, number, before, sum(tokens), min(known, default=None), max(known, default=None),
                   width, digest, docs, offsets, tokens, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, KINDS)], NAMES)

        for batch in small_batches(batches, "text"):
            ids, bounds = encode(batch.column("text"), end)
            ids = ids.astype(f"<u{width}")
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                docs.append(doc)
                tokens.append(b - a)
                frames.append(compress(ids[a:b].data))
                size += len(frames[-1])
                if size >= block:
                    yield written()
                    before, number = before + sum(tokens), number + 1
                    docs, frames, tokens, size = [], [], [], 0
        if docs:
            yield written()

    # The row number parts even a large group of equal rows.
    order = [F.asc_nulls_last("doc_id"), F.asc("tie"), F.asc("row")]
    (docs.select("doc_id", "text", F.xxhash64("text").alias("tie"), F.monotonically_increasing_id().alias("row"))
     .repartitionByRange(parts_of(docs), *order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))

    sizes = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("part")
             .agg(F.sum("n_tokens").alias("n_tokens"), F.sum(F.size("doc_ids")).alias("n_docs")))
    # One row for 64 MB of text, so one task can add them up.
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.select("part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("part_start"),
                  "n_tokens", "n_docs").write.parquet(f"{path}/parts"))


KINDS = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string(),
         pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
NAMES = [x.split()[0] for x in BLOCKS.split(", ")]


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """Documents of a folder of token files: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before, ``ids`` are little-endian 32-bit
    integers.  With ``doc_id`` only the blocks that may hold it are read, and only its own
    frames are decompressed.  Frames of another dictionary than the stored one are refused.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    digest, content = dictionary["sha256"], bytes(dictionary["content"])
    if hashlib.sha256(content).hexdigest() != digest:
        raise ValueError(f"the dictionary of {path} does not have its digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=_shared(content)).decompress
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                if row["dictionary"].as_py() != digest:
                    raise ValueError(f"a block of {path} was written with another dictionary")
                yield from documents(row, decompress)

    def documents(row: dict, decompress, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
        docs, offsets, tokens = (row[x].values for x in ("doc_ids", "offsets", "tokens"))
        frames, kind = memoryview(row["frames"].as_buffer()), f"<u{row['width'].as_py()}"
        starts = np.cumsum(np.append(row["part_start"].as_py() + row["before"].as_py(), tokens.to_numpy()))
        wanted = range(len(docs)) if doc_id is None else np.flatnonzero(
            docs.fill_null(-1 if doc_id != -1 else 0).to_numpy() == doc_id).tolist()
        offsets, held, ids = offsets.to_numpy(), [], []
        for i in wanted:
            held.append(i)
            ids.append(np.frombuffer(decompress(frames[offsets[i]:offsets[i + 1]]), kind).astype("<u4").tobytes())
            size -= len(ids[-1])
            if size < 0 or i == wanted[-1]:
                yield pa.RecordBatch.from_arrays(
                    [docs.take(pa.array(held)), pa.array(starts[held]), tokens.take(pa.array(held)),
                     pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                held, ids, size = [], [], 8 << 20

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    if doc_id is not None:
        blocks = blocks.where(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc")))
    parts = spark.read.parquet(f"{path}/parts").select("part", "part_start")
    return (blocks.join(parts, "part")
            .select("part_start", "before", "width", "dictionary", "doc_ids", "offsets", "tokens", "frames")
            .mapInArrow(run, DOCUMENTS))


def token_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to token files and read back where each lies, with a checksum."""
    path = new_run_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), tokenizer, path, end=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

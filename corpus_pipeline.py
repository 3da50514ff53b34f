"""From raw documents to training sequences.

Each stage takes the documents that the one before it kept.  All but the last return the
columns of ``documents``, so stages can be left out or put elsewhere.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.decontamination import find_benchmark_text
from tillcast.llm.near_duplicates import near_duplicate_classes
from tillcast.llm.packing import pack
from tillcast.llm.quality import fit_quality_model, grades_from_labels, quality_of
from tillcast.llm.staging import stage
from tillcast.llm.suffix_dedup import remove_repeated_bytes


SHORTEST_ITEM = 5
WORD = r"[^\x00-/:-@\[-`{-\x7F]+"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that more likely than not have the best grade; a null text is graded as an empty one."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    graded = quality_of(fit_quality_model(docs, grades_from_labels(labels), top=2))
    return docs.where(graded("text")["chance"] >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate class.

    Documents without an id stay.
    """
    others = near_duplicate_classes(docs).groupBy("doc_id").agg(
        F.every(F.col("class_id") < F.col("doc_id")).alias("other")).where("other")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes or more that occur earlier.

    A character cut in half at the edge of a passage goes too.  Every document stays, if
    with less text.
    """
    cut = remove_repeated_bytes(docs, carry=docs.columns, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("carried.text"))
    changed = cut.select("carried.*", text.alias("left_text"))
    return changed.withColumns({"text": F.col("left_text"), "n_chars": F.char_length("left_text").cast("long")}
                               ).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any phrase of the benchmark.

    Each is judged by its own text, with or without an id.  Items of fewer than
    ``SHORTEST_ITEM`` words are left out: such phrases stand in many texts by chance.
    """
    version = F.xxhash64("text")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(
        F.regexp_count("text", F.lit(WORD)) >= SHORTEST_ITEM)
    found = find_benchmark_text(docs.select(version.alias("doc_id"), "text"), benchmark)
    hit = found.where(F.size("hits") > 0).select(F.col("doc_id").alias("version")).distinct()
    return docs.withColumn("version", version).join(hit, "version", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_text", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs

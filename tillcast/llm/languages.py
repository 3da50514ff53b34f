"""Languages of web pages from several kinds of evidence.

The text, the language a page declares and the pages of the same host and address suffix
each say something.  Bayes' rule puts them together: what the text says is weighed by how
often the declaration is right and by what the host usually publishes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.staging import stage
from tillcast.llm.symbols import LOWER, text_blocks
from tillcast.llm.url_filter import host_and_path

GRAM_BITS = 16
# Three neighbouring bytes, spread over the slots of the count table.
WEIGHTS = np.array([40_503, 10_007, 257], np.uint32)


def grams(data: np.ndarray) -> np.ndarray:
    """Slot of each three-byte piece of lower-case text."""
    low = LOWER[data].astype(np.uint32)
    return (low[:-2] * WEIGHTS[0] + low[1:-1] * WEIGHTS[1] + low[2:] * WEIGHTS[2]) & np.uint32((1 << GRAM_BITS) - 1)


def gram_chances(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of the given texts, and the logarithm of each piece's chance in each.

    All texts are counted.  Each task adds up its own, so what is collected has one row per
    language and does not grow with the corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part, data, offsets in text_blocks(batches, 1 << 17):
            for k, language in enumerate(part.column("lang").to_pylist()):
                own = data[offsets[k]:offsets[k + 1]]
                if len(own) > 2:
                    held = counts.setdefault(language, np.zeros(1 << GRAM_BITS, np.int64))
                    held += np.bincount(grams(own), minlength=1 << GRAM_BITS)
        slots = {k: np.flatnonzero(v) for k, v in counts.items()}
        for language, slot in slots.items():
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(slot), pa.string()), pa.array(slot),
                                              pa.array(counts[language][slot])], ["lang", "slot", "n"])

    sums = (texts.where("lang is not null").select("lang", "text").mapInArrow(run, "lang string, slot long, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    languages, row = np.unique(sums.column("lang").to_numpy().astype(str), return_inverse=True)
    table = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    table[row, sums.column("slot").to_numpy()] += sums.column("n").to_numpy()
    return languages.tolist(), np.log(table / table.sum(axis=1, keepdims=True))


def main_text(html: Column) -> Column:
    """Readable text of a page, without navigation and code.

    It goes from the start of the first article to the end of the last one; a page that marks
    none, or only some without letters, is read whole.
    """
    def readable(part: Column) -> Column:
        body = F.regexp_replace(
            part, r"(?is)<(script|style|nav|header|footer|aside)\b[^>]*>.*?</\1\s*>|<!--.*?-->", " ")
        return F.regexp_replace(body, r"<[^>]*>|&#?\w+;", " ")

    articles = readable(F.regexp_extract(html, r"(?is)<(?:article|main)\b[^>]*>(.*)</(?:article|main)\s*>", 1))
    return F.when(articles.rlike(r"\p{L}"), articles).otherwise(readable(html))


def text_evidence(pages: DataFrame, languages: list[str], chances: np.ndarray, trust: float) -> DataFrame:
    """Add ``by_text``: the logarithm of the text's chance in each language.

    Neighbouring pieces depend on each other, so the evidence of a text grows only up to
    that of ``trust`` pieces.
    """
    @F.arrow_udf("array<double>")
    def scored(texts: pa.Array) -> pa.Array:
        out = []
        for part, data, offsets in text_blocks([pa.RecordBatch.from_arrays([texts], ["text"])], 1 << 17):
            for k in range(len(part)):
                found = grams(data[offsets[k]:offsets[k + 1]]) if offsets[k + 1] - offsets[k] > 2 else np.zeros(0, int)
                out.append(chances[:, found].sum(axis=1) * min(1.0, trust / max(len(found), 1)))
        return pa.array([x.tolist() for x in out], pa.list_(pa.float64()))

    return pages.withColumn("by_text", scored("text"))


def posterior(*evidence: Column) -> Column:
    """Chances from summed logarithms, by language."""
    total = evidence[0]
    for more in evidence[1:]:
        total = F.zip_with(total, more, lambda a, b: a + b)
    scaled = F.transform(total, lambda x: F.exp(x - F.array_max(total)))
    return F.transform(scaled, lambda x: x / F.aggregate(scaled, F.lit(0.0), lambda a, b: a + b))


def shares(pages: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Expected number of pages of each language for each combination of keys."""
    return pages.groupBy(*keys).agg(F.array(*[F.sum(F.get("belief", F.lit(i))) for i in range(size)]).alias("n"))


def identify_languages(pages: DataFrame, texts: DataFrame, weight: float = 5.0, trust: float = 60.0) -> DataFrame:
    """Language of every page, with its probability.

    ``pages`` has page_id, url and html; ``texts`` has text and lang and teaches what each
    language looks like.  How far a declared language (``<html lang>``) is to be trusted, and
    what an address suffix and a host publish, is counted over all pages from what their
    texts say.  Hosts lean on their suffix, and suffixes on all pages, with the ``weight`` of
    that many pages, so a host with few pages decides little.

    Returns page_id, lang, probability, declared and by_text (the language by text alone).
    Every row gives a row.  A page without url and html gets the most common language;
    without any texts to learn from, lang is null.
    """
    languages, chances = gram_chances(texts)
    names = F.array(*map(F.lit, languages)).cast("array<string>")
    host = host_and_path(F.col("url"))[0]
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1))
    parts = pages.select("page_id", host.alias("host"), F.coalesce(declared, F.lit("")).alias("declared"),
                         F.coalesce(main_text(F.col("html")), F.lit("")).alias("text"))
    parts = parts.withColumn("suffix", F.substring_index("host", ".", -1))
    if not languages:
        none = F.lit(None).cast("string")
        return parts.select("page_id", none.alias("lang"), F.lit(None).cast("double").alias("probability"),
                            "declared", none.alias("by_text"))
    size = len(languages)
    seen = stage(text_evidence(parts, languages, chances, trust).drop("text")
                 .withColumn("belief", posterior(F.col("by_text"))), "text-evidence")

    logs = lambda top, base: F.zip_with(top, base, lambda a, b: F.log(a / b))
    smooth = lambda n, above: F.zip_with(n, above, lambda a, b: (a + weight * b) / (
        F.aggregate(n, F.lit(0.0), lambda x, y: x + y) + weight))
    everything = shares(seen, [], size).select(F.transform("n", lambda x: x + 1.0).alias("all"))
    overall = everything.select("all", F.transform("all", lambda x: x / F.aggregate(
        "all", F.lit(0.0), lambda a, b: a + b)).alias("overall"))
    # One row, joined to tables of one row per suffix or declared language.
    suffixes = shares(seen, ["suffix"], size).join(F.broadcast(overall)).select(
        "suffix", smooth(F.col("n"), F.col("overall")).alias("of_suffix"))
    hosts = shares(seen, ["host", "suffix"], size).join(suffixes, "suffix").select(
        "host", F.transform(smooth(F.col("n"), F.col("of_suffix")), lambda x: F.log(x)).alias("prior"))
    declarations = shares(seen, ["declared"], size).join(F.broadcast(overall)).select(
        "declared", logs(F.zip_with("n", "overall", lambda a, b: a + b), F.col("all")).alias("by_declared"))

    judged = seen.join(hosts, "host").join(declarations, "declared").withColumn(
        "chance", posterior(F.col("by_text"), F.col("by_declared"), F.col("prior")))
    named = lambda c: F.get(names, F.array_position(c, F.array_max(c)).cast("int") - 1)
    return judged.select("page_id", named(F.col("chance")).alias("lang"), F.array_max("chance").alias("probability"),
                         "declared", named(F.col("belief")).alias("by_text"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page; the documents teach what each language looks like."""
    return identify_languages(spark.read.parquet(f"{root}/pages.parquet"), spark.read.parquet(f"{root}/documents.parquet"))

"""Quality grades of documents from an ordinal regression on hashed text features.

A document's score is one weighted sum over its features.  Thresholds cut the score into
ordered grades (a cumulative link model), so a document has a probability for every grade,
an expected grade and a probability of reaching the grade that is wanted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.symbols import BYTE_SYMBOLS, LOWER, MULTIPLIER, PUNCTUATION, Passages, mix, text_blocks, words

FEATURE_BITS = 20
STEM = 5
# Everything but marks: runs of marks are features of their own.
NO_MARKS = bytes(b for b in range(256) if b <= 32 or b >= 127 or 48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct features of each text: text number and hashed feature.

    Features are lower-case words, their first letters, runs of marks, how often a word
    follows itself, and how many of the words are written in capitals.
    """
    lower = LOWER[data]
    symbols, bounds = words(lower, offsets, PUNCTUATION)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    inside = np.ones(256, bool)
    inside[list(PUNCTUATION)] = False
    starts = _word_starts(inside[lower], offsets)
    ends = np.append(np.flatnonzero(~inside[lower]), len(data))
    ends = np.minimum(ends[np.searchsorted(ends, starts)], offsets[1:][text])
    stems = mix(Passages(BYTE_SYMBOLS[lower]).digests(starts, np.minimum(starts + STEM, ends)))
    marks, mark_bounds = words(data, offsets, NO_MARKS)
    marked = np.repeat(np.arange(len(offsets) - 1), np.diff(mark_bounds))

    total = np.maximum(np.diff(bounds), 1)
    again = np.flatnonzero((symbols[1:] == symbols[:-1]) & (text[1:] == text[:-1]))
    capital = (data[starts] != lower[starts]) & (data[np.minimum(starts + 1, len(data) - 1)]
                                                 != lower[np.minimum(starts + 1, len(data) - 1)])
    shares = [np.bincount(text[at], minlength=len(total)) / total for at in (again, np.flatnonzero(capital))]
    shapes = [np.ceil(8 * s).astype(np.uint64) + np.uint64(16 * k) for k, s in enumerate(shares)]
    number = np.concatenate([text, text, marked, *[np.arange(len(total))] * 2]).astype(np.uint64)
    found = np.concatenate([symbols, stems, mix(marks + np.uint64(1)), *(mix((s + np.uint64(1)) * np.uint64(MULTIPLIER)) for s in shapes)])
    pairs = np.unique((number << np.uint64(FEATURE_BITS)) | (found >> np.uint64(64 - FEATURE_BITS)))
    return ((pairs >> np.uint64(FEATURE_BITS)).astype(np.int64),
            (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64))


def _word_starts(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[edges] = inside[edges]
    return np.flatnonzero(starts)


@dataclass
class GradeModel:
    """Feature weights shared by all grades, and the thresholds between them."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, text: np.ndarray, feature: np.ndarray, texts: int) -> np.ndarray:
        return np.bincount(text, self.weights[feature], texts)

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 upwards or a better one, by column."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -40, 40)))


def fit_grades(text: np.ndarray, feature: np.ndarray, grades: np.ndarray, top: int, steps: int = 200,
               penalty: float = 1.0, rate: float = 0.1, telling: float = 5.0) -> GradeModel:
    """Maximum likelihood of grades from 0 to ``top``, with a penalty on squared weights.

    Only telling features get a weight: those whose texts reach some grade that many standard
    errors more or less often than all texts do.  Thresholds stay ordered because each is
    the one below plus a positive step.
    """
    n = len(grades)
    seen = np.stack([np.bincount(feature[(grades == g)[text]], minlength=1 << FEATURE_BITS) for g in range(top + 1)])
    total, chosen = seen.sum(axis=0), np.zeros(1 << FEATURE_BITS, bool)
    for cut in range(1, top + 1):
        share = (grades >= cut).mean()
        apart = seen[cut:].sum(axis=0) - share * total
        chosen |= np.abs(apart) > telling * np.sqrt(share * (1 - share) * total)
    text, used = text[chosen[feature]], feature[chosen[feature]]
    kept, column = np.unique(used, return_inverse=True)
    # The first threshold and the logarithms of the steps to the next ones.
    parameters = np.concatenate([np.zeros(len(kept)), np.r_[-1.0, np.zeros(top - 1)]])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, cuts = parameters[:len(kept)], parameters[len(kept):]
        thresholds = np.cumsum(np.r_[cuts[:1], np.exp(cuts[1:])])
        score = np.bincount(text, weights[column], n)
        above = np.c_[np.ones(n), 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -40, 40))), np.zeros(n)]
        high, low = above[np.arange(n), grades], above[np.arange(n), grades + 1]
        slope_high, slope_low = high * (1 - high), low * (1 - low)
        chance = np.maximum(high - low, 1e-9)
        pull = (slope_high - slope_low) / chance
        by_threshold = np.zeros((n, top + 2))
        by_threshold[np.arange(n), grades] -= slope_high / chance
        by_threshold[np.arange(n), grades + 1] += slope_low / chance
        on_cuts = by_threshold[:, 1:-1].sum(axis=0)
        through = on_cuts[::-1].cumsum()[::-1]
        gradient = np.concatenate([np.bincount(column, pull[text], len(kept)) - penalty * weights,
                                   np.r_[through[:1], through[1:] * np.exp(cuts[1:])]])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        parameters = parameters + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    all_weights = np.zeros(1 << FEATURE_BITS)
    all_weights[kept] = parameters[:len(kept)]
    cuts = parameters[len(kept):]
    return GradeModel(all_weights, np.cumsum(np.r_[cuts[:1], np.exp(cuts[1:])]))


def fit_quality_model(docs: DataFrame, grades: DataFrame, top: int, sample: int = 10_000) -> GradeModel:
    """Fit the model on at most ``sample`` graded documents, drawn by a hash of their id.

    ``grades`` has doc_id and grade (0 to ``top``).  Rows without either are skipped; of
    several grades of a document the lowest counts.  Without graded documents the model
    gives every text the best grade.
    """
    drawn = (grades.where("doc_id is not null and grade is not null").groupBy("doc_id")
             .agg(F.min("grade").cast("int").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_blocks(batches):
            text, feature = features(data, offsets)
            ends = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("grade"), pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32)))],
                ["grade", "features"])

    table = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
             .mapInArrow(run, "grade int, features array<int>").toArrow().combine_chunks())
    if not len(table):
        return GradeModel(np.zeros(1 << FEATURE_BITS), np.full(top, -40.0))
    found = table.column("features").combine_chunks()
    text = np.repeat(np.arange(len(table), dtype=np.int32), found.value_lengths().to_numpy())
    return fit_grades(text, found.flatten().to_numpy(), table.column("grade").to_numpy(), top)


def quality_of(model: GradeModel) -> Callable[[Column], Column]:
    """Column function from a text to its expected grade and its chance of the best grade."""
    @F.arrow_udf("struct<expected_grade: double, chance: double>")
    def graded(texts: pa.Array) -> pa.Array:
        out = []
        for part, data, offsets in text_blocks([pa.RecordBatch.from_arrays([texts], ["text"])]):
            out.append(model.at_least(model.scores(*features(data, offsets), len(part))))
        chances = np.concatenate(out) if out else np.zeros((0, len(model.thresholds)))
        return pa.StructArray.from_arrays([pa.array(chances.sum(axis=1)), pa.array(chances[:, -1])],
                                          ["expected_grade", "chance"])

    return graded


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Grade 0 for toxic documents, 1 for others of low quality, 2 for good ones."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def grade_documents(docs: DataFrame, grades: DataFrame, top: int = 2, least: float = 0.5) -> DataFrame:
    """Grade every document by a model of the graded ones.

    Returns doc_id, text, expected_grade (0 to ``top``), chance (of the best grade) and kept
    (whether that chance is at least ``least``).  A null text is graded as an empty one;
    every row gets a row, and other columns are ignored.
    """
    graded = quality_of(fit_quality_model(docs, grades, top))
    return docs.select("doc_id", "text", graded("text").alias("quality")).select(
        "doc_id", "text", "quality.expected_grade", "quality.chance", (F.col("quality.chance") >= least).alias("kept"))


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to train on."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return grade_documents(spark.read.parquet(f"{root}/documents.parquet"), grades_from_labels(labels)).drop("text")

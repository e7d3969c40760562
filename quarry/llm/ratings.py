"""Selecting documents by graded ratings: ordinal regression with cumulative links on hashed text.

One weight per hashed feature gives a document's score, whatever the grade; ordered thresholds cut the
scores into grades: P(grade > k) = logistic(score - threshold k).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.sources.tables import Tables

#: Hashed features; rated documents to learn from at most; how many of them a feature must be in to
#: have a weight; passes over them; and the slope that a weight other than zero must be worth.
FEATURES, SAMPLE, LEAST_DOCUMENTS, PASSES, LASSO = 1 << 21, 10_000, 8, 150, 1e-4


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, and their offsets.

    They are its lower-case words and runs of letters, the last two bytes of words that end otherwise, and how much
    of the text repeats the word before or is a capital, in tenths.
    """
    data, offsets = bytetext.joined(texts)
    starts, stops, firsts = bytetext.words(data, offsets)
    word = bytetext.hashes(bytetext.LOWER[data], starts, stops)
    letter = (data >= 128) | ((bytetext.LOWER[data] >= 97) & (bytetext.LOWER[data] <= 122))
    begin, end, runs = bytetext.spans(letter, offsets)
    run = bytetext.hashes(bytetext.LOWER[data], begin, end)
    endings = bytetext.mix(bytetext.hashes(data, np.maximum(stops - 2, starts), stops) + np.uint64(1))
    endings = np.where(letter[stops - 1], np.uint64(0), endings)
    again = np.concatenate(([False], word[1:] == word[:-1]))[: len(word)]
    shares = [bytetext.per_text(marked, at) * 10 // np.maximum(np.diff(at), 1) for marked, at in ((again, firsts), ((data >= 65) & (data <= 90), offsets))]
    found = []
    for k in range(len(offsets) - 1):
        extra = bytetext.mix(np.array([20 + shares[0][k], 40 + shares[1][k]], np.uint64))
        each = np.concatenate([word[firsts[k] : firsts[k + 1]], run[runs[k] : runs[k + 1]], endings[firsts[k] : firsts[k + 1]], extra])
        found.append(np.unique((each % np.uint64(FEATURES)).astype(np.int32)))
    return np.concatenate([*found, np.empty(0, np.int32)]), np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int64)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class Grades:
    """Weights and thresholds, fitted by Adam on the mean log-likelihood of the grades 0 to ``top``."""

    def __init__(self, found: np.ndarray, offsets: np.ndarray, grades: np.ndarray, top: int):
        share = np.array([(grades > k).mean() for k in range(top)]).clip(0.01, 0.99) if len(grades) else np.full(top, 0.5)
        first = -np.log(share / (1 - share))
        kept = np.flatnonzero(np.bincount(found, minlength=FEATURES) >= LEAST_DOCUMENTS)
        place = np.full(FEATURES, -1)
        place[kept] = np.arange(len(kept))
        owner = np.repeat(np.arange(len(grades)), np.diff(offsets))[place[found] >= 0]
        found, n = place[found][place[found] >= 0], len(kept)
        # The first threshold and the logarithms of the steps to the next ones keep their order.
        values = np.concatenate((np.zeros(n), first[:1], np.log(np.maximum(np.diff(first), 0.1))))
        mean, square = np.zeros_like(values), np.zeros_like(values)
        thresholds = lambda: np.cumsum(np.concatenate((values[n : n + 1], np.exp(values[n + 1 :]))))
        for step in range(1, PASSES + 1 if len(grades) else 1):
            bounds = np.concatenate(([-np.inf], thresholds(), [np.inf]))
            score = np.bincount(owner, values[found], len(grades))
            above, below = _logistic(bounds[grades + 1] - score), _logistic(bounds[grades] - score)
            chance = np.maximum(above - below, 1e-12)
            slopes = above * (1 - above) / chance, below * (1 - below) / chance
            by_score = (slopes[0] - slopes[1]) / len(grades)
            by_bound = np.bincount(grades + 1, -slopes[0], top + 2) + np.bincount(grades, slopes[1], top + 2)
            by_bound = by_bound[1:-1] / len(grades)
            later = np.cumsum(by_bound[::-1])[::-1]
            slope = np.concatenate((np.bincount(found, by_score[owner], n), later[:1], later[1:] * np.exp(values[n + 1 :])))
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
            rate = 0.05 / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
            values -= rate * mean / (1 - 0.9**step)
            values[:n] = np.sign(values[:n]) * np.maximum(np.abs(values[:n]) - rate[:n] * LASSO, 0)
        self.weights, self.thresholds = np.zeros(FEATURES, np.float32), thresholds()
        self.weights[kept] = values[:n]

    def score(self, found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0.0], np.cumsum(self.weights[found])))[offsets]
        return np.diff(total)

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) of each text (rows) for each k (columns)."""
        return _logistic(score[:, None] - self.thresholds)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bytetext.slices(batches, "text"):
        found, offsets = features(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(found))
        yield pa.RecordBatch.from_arrays([batch.column("grade"), lists], ["grade", "features"])


def fit_grades(rated: DataFrame, top: int, sample: int = SAMPLE) -> Grades:
    """Learn from rows of (id, text, grade), at most ``sample`` of them, drawn by the hash of the id.

    Rows with a null grade or id are left out.
    """
    drawn = rated.where("grade BETWEEN 0 AND " + str(top)).orderBy(F.xxhash64("id"), "id").limit(sample)
    table = drawn.select("grade", "text").mapInArrow(_features, "grade int, features array<int>").toArrow().combine_chunks()
    lists = table["features"].combine_chunks()
    sizes = np.asarray(lists.value_lengths()).astype(np.int64)
    return Grades(np.asarray(lists.flatten()), np.concatenate(([0], np.cumsum(sizes))), table["grade"].to_numpy().astype(np.int64), top)


def _graded(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.slices(batches, "text"):
            tails = model.value.tails(model.value.score(*features(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(tails.sum(1)), pa.array(tails[:, -1])], ["id", "expected_grade", "top_chance"])

    return run


def graded_documents(docs: DataFrame, model: Grades, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, expected_grade, top_chance (of the highest grade) and selected (whether it is over a half).

    A null text is empty and gets the grade that no features imply.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, expected_grade double, top_chance double"
    found = rows.mapInArrow(_graded(docs.sparkSession.sparkContext.broadcast(model)), schema)
    return found.withColumn("selected", F.col("top_chance") > 0.5).withColumnRenamed("id", id_col)


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good, learned from the rated ones."""
    tables = Tables(spark, tables_dir)
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1).cast("int")
    rated = tables.labels.select("doc_id", grade.alias("grade")).where("grade IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    rated = tables.documents.select("doc_id", "text").join(F.broadcast(rated), "doc_id").withColumnRenamed("doc_id", "id")
    return graded_documents(tables.documents, fit_grades(rated, top=2))

"""Grade texts by an ordinal regression on rated examples.

Ratings have an order, from 0 up.  The model gives each text one score, the sum of the weights of its hashed
words and signs, and places ordered thresholds on the same scale; the chance that a text is rated above a
threshold is the logistic function of the distance.  All grades share the weights, so a few examples of one
grade help the others.  From the chances follow the expected grade and the chance of at least a given grade.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from corpusflow.llm.common import byte_texts, table, with_small_batches

_SIZE = 1 << 18
_UPPER = bytes(range(65, 91))
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_SIGNS_OUT = bytes.maketrans(_SIGNS, b" " * len(_SIGNS))
_SIGNS_ONLY = bytes(b if b in _SIGNS else 32 for b in range(256))


def features(text: bytes) -> np.ndarray:
    """Places of a text's different words, runs of signs and habits of writing, each hashed.

    The habits are the shares of capitals, of signs and of new words, in steps that double.
    """
    words = text.lower().translate(_SIGNS_OUT).split()
    found = set(words)
    different = len(found)
    found.update(text.translate(_SIGNS_ONLY).split())
    habits = {
        b"capitals": (len(text) - len(text.translate(None, _UPPER))) / max(len(text), 1),
        b"signs": (len(text) - len(text.translate(None, _SIGNS))) / max(len(text), 1),
        b"new": different / max(len(words), 1),
    }
    found.update(b"\0%s%d" % (name, int(100 * share).bit_length()) for name, share in habits.items())
    return np.unique(np.array([crc32(w) for w in found], np.int64) % _SIZE)


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` of the hashed features and the ordered ``thresholds`` between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: Iterable[bytes]) -> np.ndarray:
        """For each text the chances of a grade of at least 1, 2, ..."""
        scores = np.array([self.weights[features(t)].sum() for t in texts])
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit(texts: list[bytes], grades: np.ndarray, steps: int = 250, rate: float = 0.05, sparing: float = 1e-4,
        least_texts: int = 4) -> OrdinalModel:
    """Maximum likelihood by Adam, with few weights.

    Each step takes ``sparing`` off the gradient's pull, so that only features with a steady effect keep a
    weight, and chance words of a long text don't add up.  Features of under ``least_texts`` texts have none.
    """
    top = max(int(grades.max(initial=0)), 1)
    places = [features(t) for t in texts]
    row = np.repeat(np.arange(len(texts)), [len(p) for p in places])
    place = np.concatenate([np.zeros(0, np.int64), *places])
    frequent, place = np.unique(place, return_inverse=True)
    common = np.bincount(place, minlength=len(frequent)) >= least_texts
    row, place = row[common[place]], (np.cumsum(common) - 1)[place[common[place]]]
    size = int(common.sum())
    share = np.full(len(texts), 1 / max(len(texts), 1))
    # The first threshold, then the logarithms of the gaps between thresholds, which keep them in order.
    values = np.concatenate([np.zeros(size), [-0.5], np.zeros(top - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[size + 1:])
        thresholds = values[size] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, values[place], len(texts))
        below = 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -50, 50)))
        below = np.pad(below, ((0, 0), (1, 1)), constant_values=(0, 1))
        lower, upper = (below[np.arange(len(texts)), grades + k] for k in (0, 1))
        chance = np.maximum(upper - lower, 1e-12)
        slope = np.zeros((len(texts), top + 2))
        slope[np.arange(len(texts)), grades + 1] += upper * (1 - upper) / chance
        slope[np.arange(len(texts)), grades] -= lower * (1 - lower) / chance
        by_threshold = share @ slope[:, 1:-1]
        gradient = np.concatenate([
            np.bincount(place, (share * (upper + lower - 1))[row], size),
            [by_threshold.sum()], gaps * np.cumsum(by_threshold[::-1])[::-1][1:]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        pace = rate / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        values = values + pace * mean / (1 - 0.9**step)
        values[:size] = np.sign(values[:size]) * np.maximum(np.abs(values[:size]) - sparing * pace[:size], 0)
    weights = np.zeros(_SIZE, np.float32)
    weights[frequent[common]] = values[:size]
    return OrdinalModel(weights, values[size] + np.concatenate([[0.0], np.cumsum(np.exp(values[size + 1:]))]))


def train(docs: DataFrame, ratings: DataFrame, most_examples: int = 5000) -> OrdinalModel:
    """A model from ``ratings`` (doc_id, grade) of documents (doc_id, text).

    At most ``most_examples`` rated documents are used, chosen by a hash of their id; this bounds what reaches
    the driver.  A document rated more than once has its lowest grade, and of rows with one id the first in text
    order counts.  Unrated documents and null grades are left out.  Without any example all grades are as likely.
    """
    chosen = (ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples).collect())
    known = docs.sparkSession.createDataFrame([(r["doc_id"], r["grade"]) for r in chosen], "doc_id long, grade int")
    examples = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known), "doc_id")
        .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "grade").toArrow())
    return fit(list(byte_texts(examples["text"].combine_chunks())), examples["grade"].to_numpy().astype(np.int64))


def grade_texts(df: DataFrame, model: OrdinalModel, least_grade: int, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the chance of at least ``least_grade``.

    A null text counts as empty.  Input columns of these names are replaced.
    """
    @F.arrow_udf(ArrayType(DoubleType()))
    def chances(column: pa.Array) -> pa.Array:
        found = model.above(byte_texts(column))
        return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))

    total = F.aggregate("__above", F.lit(0.0), lambda a, b: a + b)
    return with_small_batches(df).withColumn("__above", chances(text)).withColumns(
        {"expected_grade": total, "tail_probability": F.get("__above", F.lit(least_grade - 1))}).drop("__above")


def document_ratings(labels: DataFrame) -> DataFrame:
    """Ratings from yes-or-no labels: 0 toxic, 1 of low quality, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        F.col("quality") == 1, 2).alias("grade"))


def grade_documents(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """All columns of the documents with their grade; ``kept`` says whether they are more likely good than not."""
    rated = table(spark, tables_dir, "documents")
    model = train(rated, document_ratings(table(spark, tables_dir, "labels")))
    graded = grade_texts(rated if docs is None else docs, model, least_grade=2)
    return graded.withColumn("kept", F.col("tail_probability") >= 0.5)


def grade_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, the chance that it is good, and the decision."""
    return grade_documents(spark, tables_dir).select("doc_id", "expected_grade", "tail_probability", "kept")

"""Grade documents with an ordinal cumulative-link regression on hashed text.

Raters' grades 0, 1, ... are ordered. One weight vector over hashed words scores a document, and ordered
thresholds cut the score into grades: P(grade <= k) = sigmoid(threshold_k - score). The model gives an
expected grade and the probability of reaching a given grade, which is what selection needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frauddesk.llm.arrays import LETTER_OR_DIGIT, LOWER, text_chunks, utf8, word_hashes, word_spans

BITS = 18
#: Bytes of signs such as ``|`` or ``***``: neither letters, digits nor space.
_SIGN = ~LETTER_OR_DIGIT
_SIGN[[0x20, *range(0x09, 0x0E)]] = False


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each document, and their bounds.

    Features are words, runs of signs, and how much the document repeats its own words.
    """
    data = LOWER[data]
    kinds = []
    for table in (LETTER_OR_DIGIT, _SIGN):
        first, stop, of_document = word_spans(data, bounds, table)
        document = np.repeat(np.arange(len(bounds) - 1), np.diff(of_document))
        hashed = (word_hashes(data, first, stop) >> np.uint64(64 - BITS)).astype(np.int64)
        kinds.append(np.unique(document << BITS | hashed))
        if table is LETTER_OR_DIGIT:
            words = np.diff(of_document)
    distinct = np.bincount(kinds[0] >> BITS, minlength=len(words))
    share = (distinct * 10 // np.maximum(words, 1)).astype(np.int64) + 11 * np.minimum(np.log2(words + 1), 15).astype(np.int64)
    extra = np.arange(len(words)) << BITS | (share * 2654435761 & (1 << BITS) - 1)
    keys = np.unique(np.concatenate([*kinds, extra]))
    return keys & (1 << BITS) - 1, np.searchsorted(keys >> BITS, np.arange(len(words) + 1))


def _sums(weights: np.ndarray, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0.0, np.cumsum(weights[found]))[bounds])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass(frozen=True)
class GradeModel:
    """Weights of the hashed features and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... of each document."""
        return _sigmoid(_sums(self.weights, found, bounds)[:, None] - self.thresholds)


def fit_grades(documents: DataFrame, ratings: DataFrame, per_grade: int = 4000, least_documents: int = 8, penalty: float = 5e-4, steps: int = 300) -> GradeModel:
    """Learn from ``text`` of ``documents`` and ``grade`` (0, 1, ...) of ``ratings``, matched by doc_id.

    Rows with a NULL in either are left out. At most ``per_grade`` ratings of each grade, picked by a hash of doc_id, are used, and features
    seen in fewer than ``least_documents`` of them are ignored. Each grade counts equally.
    """
    picked = ratings.where("grade IS NOT NULL").select("doc_id", "grade", F.pmod(F.xxhash64("doc_id"), F.lit(256)).alias("slice")).distinct()
    for group in (["grade", "slice"], ["grade"]):  # first within slices, so that no task ranks all ratings of a grade
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        picked = picked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_grade).drop("place")
    picked = picked.select("doc_id", "grade")

    def extract(batches) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found, bounds = features(*utf8(chunk["text"]))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32()))
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], chunk["grade"], lists], names=["doc_id", "grade", "found"])

    # at most per_grade rows for each grade, so they can be sent to every task and no text is shuffled
    sample = documents.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(picked), "doc_id").mapInArrow(extract, "doc_id long, grade int, found array<int>")
    sample = sample.groupBy("doc_id", "grade").agg(F.min("found").alias("found")).toArrow().sort_by([("doc_id", "ascending"), ("grade", "ascending")])  # one text of those that share an id
    if not sample.num_rows:
        return GradeModel(np.zeros(1 << BITS), np.zeros(1))
    lists = sample["found"].combine_chunks()
    found = lists.flatten().to_numpy()
    bounds = np.append(0, np.cumsum(np.diff(lists.offsets.to_numpy())))
    grade = sample["grade"].to_numpy()
    return _fit(found, bounds, grade, least_documents, penalty, steps)


def _fit(found: np.ndarray, bounds: np.ndarray, grade: np.ndarray, least_documents: int, penalty: float, steps: int) -> GradeModel:
    """Maximise the weighted likelihood with Adam; thresholds stay ordered through positive gaps."""
    n, top = len(grade), max(int(grade.max()), 1)
    use = np.flatnonzero(np.bincount(found, minlength=1 << BITS) >= least_documents)
    number = np.full(1 << BITS, -1)
    number[use] = np.arange(len(use))
    found = number[found]
    bounds = np.append(0, np.cumsum(found >= 0))[bounds]
    found = found[found >= 0]
    share = np.bincount(grade, minlength=top + 1)[grade] * (len(np.unique(grade)) / n)
    cut = np.zeros(top)  # first threshold, then logarithms of the gaps
    weights = np.zeros(len(use))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (weights, cut)]
    counts = np.diff(bounds)
    for step in range(1, steps + 1):
        gaps = np.append(cut[0], np.exp(cut[1:]))
        edges = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        score = _sums(weights, found, bounds)
        above, below = _sigmoid(edges[grade + 1] - score), _sigmoid(edges[grade] - score)
        mass = np.maximum(above - below, 1e-9) * share
        up, down = above * (1 - above) / mass, below * (1 - below) / mass
        by_edge = np.bincount(grade + 1, up, top + 2) - np.bincount(grade, down, top + 2)
        by_cut = np.cumsum(by_edge[1:-1][::-1])[::-1] * np.append(1.0, gaps[1:])
        slopes = (np.bincount(found, np.repeat(up - down, counts), len(use)) / n + penalty * weights, -by_cut / n)
        for parameter, slope, (mean, square) in zip((weights, cut), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            parameter -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    every = np.zeros(1 << BITS)
    every[use] = weights
    return GradeModel(every, np.cumsum(np.append(cut[0], np.exp(cut[1:]))))


def grade_documents(documents: DataFrame, model: GradeModel) -> DataFrame:
    """Grade every whole text: doc_id, expected_grade, and ``tails``, where item k is P(grade >= k + 1).

    A NULL text is graded like an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batches) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            tails = shared.value.tails(*features(*utf8(chunk["text"])))
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(tails.sum(1)), pa.array(list(tails), pa.list_(pa.float64()))], names=["doc_id", "expected_grade", "tails"])

    return documents.select("doc_id", "text").mapInArrow(grade, "doc_id long, expected_grade double, tails array<double>")

"""Identify languages with a string kernel, Nystrom landmarks and kernel ridge regression.

A text is the set of hashed character n-grams present in it (a blended spectrum). The kernel of two texts
is the cosine of their sets. A few training texts serve as landmarks; kernel values against them, whitened,
are the features of a one-versus-rest ridge regression. Scoring a batch is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frauddesk.llm.arrays import LOWER, text_chunks, utf8

UNDETERMINED = "und"
#: Documents handled at once; their n-gram sets take this many times ``BUCKETS`` bytes.
_ROWS = 256
BUCKETS = 8192


def spectrum(data: np.ndarray, bounds: np.ndarray, sizes: tuple[int, ...] = (1, 2, 3)) -> np.ndarray:
    """0/1 matrix of hashed byte n-grams present in each document, A-Z lower-cased."""
    data = LOWER[data].astype(np.uint32)
    rows = np.repeat(np.arange(len(bounds) - 1, dtype=np.int64) * BUCKETS, np.diff(bounds))
    present = np.zeros((len(bounds) - 1) * BUCKETS, np.uint8)
    code = np.zeros(len(data), np.uint32)
    for n in range(1, max(sizes) + 1):
        code = (code[: len(data) - n + 1] << np.uint32(8)) | data[n - 1 :]
        if n in sizes and len(code):
            bucket = (code + np.uint32(n)) * np.uint32(2654435761) >> np.uint32(19)
            inside = rows[: len(code)] == rows[n - 1 :]
            present[(rows[: len(code)] + bucket)[inside]] = 1
    return present.reshape(-1, BUCKETS)


def _unit(present: np.ndarray) -> np.ndarray:
    x = present.astype(np.float32)
    return x / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Landmark sets scaled to unit length, the weight of each landmark for each language, and the least
    likeness to some landmark of a text in a learned language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    least_likeness: float = 0.0

    def scores(self, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One column per language, about 1 for the right one and -1 for the others; and each text's likeness."""
        kernel = _unit(present) @ self.landmarks.T
        return np.hstack([kernel, np.ones((len(kernel), 1), np.float32)]) @ self.weights, likeness(kernel, present, self.landmarks)


def likeness(kernel: np.ndarray, present: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Largest share of n-grams, of the smaller of both sets, that each text has in common with a landmark.

    The kernel of a short and a long text is small in any language; this share is not.
    """
    own, other = (np.maximum(np.count_nonzero(x, axis=1), 1) for x in (present, landmarks))
    ratio = own[:, None] / other
    return (kernel * np.sqrt(np.maximum(ratio, 1 / ratio))).max(1)


def fit_language_model(labelled: DataFrame, per_language: int = 300, landmarks: int = 128, ridge: float = 1e-3) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``labelled``; rows with a NULL in either are left out.

    At most ``per_language`` texts of each language, picked by a hash of doc_id, are used, and one of those that share a doc_id. Only their
    n-gram sets, one kilobyte each, reach the driver. With no labelled row the model knows no language.
    The texts that are no landmarks show how little a text in a learned language may resemble all landmarks;
    the limit is four fifths of the least likeness among them, and 0 when every text is a landmark.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    picked = rows.select("doc_id", "lang").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).drop("lang")

    def sets(batches) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, max_rows=_ROWS):
            packed = np.packbits(spectrum(*utf8(chunk["text"])), axis=1)
            yield pa.RecordBatch.from_arrays([chunk["lang"], chunk["place"], pa.array([p.tobytes() for p in packed], pa.binary())], names=["lang", "place", "grams"])

    # at most per_language rows for each language, so the ids can be sent to every task
    sample = rows.join(F.broadcast(picked), "doc_id").mapInArrow(sets, "lang string, place int, grams binary")
    sample = sample.groupBy("lang", "place").agg(F.min("grams").alias("grams")).collect()  # one text of those that share an id
    sample.sort(key=lambda r: (r["place"], r["lang"], r["grams"]))
    languages = sorted({r["lang"] for r in sample})
    if not sample:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros((1, 0), np.float32))
    x = _unit(np.unpackbits(np.array([np.frombuffer(r["grams"], np.uint8) for r in sample]), axis=1))
    y = np.array([[1.0 if r["lang"] == name else -1.0 for name in languages] for r in sample])
    points = x[:landmarks]
    values, vectors = np.linalg.eigh((points @ points.T).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-4))
    features = np.hstack([(x @ points.T) @ whiten, np.ones((len(x), 1))])
    solved = np.linalg.solve(features.T @ features + ridge * len(x) * np.eye(features.shape[1]), features.T @ y)
    others = x[landmarks:]
    least = 0.8 * float(likeness(others @ points.T, others, points).min()) if len(others) else 0.0
    return LanguageModel(languages, points, np.vstack([whiten @ solved[:-1], solved[-1:]]).astype(np.float32), least)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, a score from 0 to 1, and ``familiar``.

    Only ``text`` is looked at. A NULL text, or one without any letter, is ``und`` with score 0, as is
    every text when the model knows no language. ``familiar`` is false for a text without any letter and for
    one that resembles no learned language; a model that knows none has no ground to call a text unfamiliar.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for chunk in text_chunks(batches, max_rows=_ROWS):
            familiar = np.array([any(map(str.isalpha, text or "")) for text in chunk["text"].to_pylist()], bool)
            known = familiar & bool(model.languages)
            names, scores = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
            if known.any():
                all_scores, alike = (x[known] for x in model.scores(spectrum(*utf8(chunk["text"]))))
                familiar[known] = alike >= model.least_likeness
                names[known] = np.array(model.languages, object)[all_scores.argmax(1)]
                scores[known] = np.clip((all_scores.max(1) + 1) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(names, pa.string()), pa.array(scores), pa.array(familiar)], names=["doc_id", "lang_pred", "score", "familiar"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, familiar boolean")

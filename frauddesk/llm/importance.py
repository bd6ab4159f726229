"""Resample a corpus towards a target: weigh documents by how much their words resemble the target's.

Features are runs of one to three words, hashed into buckets by CRC-32. A dictionary of the distinct words, each
between delimiters, is an Aho-Corasick automaton whose payloads carry a word's CRC and length. Scanning a text
emits its words' payloads, and the CRC of a run follows from the payloads of its words, so no run is ever
spelled out. Buckets are counted over both tables; a document weighs the sum of its features' log-ratios, and adding
seeded Gumbel noise to the weights turns the highest scores into a weighted draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frauddesk.llm.arrays import LETTER_OR_DIGIT, LOWER, text_chunks, utf8
from frauddesk.llm.ordering import numbered
from frauddesk.plans.storage import new_run_folder

BUCKETS = 10_000
#: Lower-cases A-Z and turns every byte outside words into a space.
_WORDS = np.where(LETTER_OR_DIGIT[LOWER], LOWER, 0x20).astype(np.uint8)
#: A payload is a word's CRC above this many bits that hold its length.
_LENGTH_BITS = np.uint64(32)
#: Shifts by fewer bytes than this have a table of their own.
_DIRECT = 64
_RUN_WORDS = 3


def _look_up(table: np.ndarray, crc: np.ndarray, which: np.ndarray | int = 0) -> np.ndarray:
    """Value at each ``crc`` of a linear map, whose ``table[which]`` lists its values for each byte and place."""
    at = crc.astype(np.int64)
    return table[which, 0, at & 255] ^ table[which, 1, at >> 8 & 255] ^ table[which, 2, at >> 16 & 255] ^ table[which, 3, at >> 24]


def _shift_tables() -> tuple[np.ndarray, np.ndarray]:
    """Tables of what n further bytes do to a CRC, for n below ``_DIRECT`` and for ``_DIRECT`` times powers of two."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> np.uint32(1)) ^ (step & np.uint32(1)) * np.uint32(0xEDB88320)  # the CRC-32 polynomial
    direct = np.zeros((_DIRECT + 1, 4, 256), np.uint32)
    direct[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for n in range(_DIRECT):
        direct[n + 1] = step[direct[n] & 255] ^ (direct[n] >> np.uint32(8))
    doubled = [direct[_DIRECT]]
    while len(doubled) < 32:
        doubled.append(_look_up(doubled[-1][None], doubled[-1]))
    return direct[:_DIRECT], np.array(doubled)


_SHIFT, _LONG_SHIFT = _shift_tables()
_SPACE = np.uint32(zlib.crc32(b" "))


def appended(crc: np.ndarray, more: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC of each text followed by another one of ``length`` bytes, from both their CRCs."""
    out = _look_up(_SHIFT, crc, length % _DIRECT)
    rest, power = length // _DIRECT, 0
    while rest.any():
        odd = rest & 1 == 1
        out[odd] = _look_up(_LONG_SHIFT, out[odd], power)
        rest, power = rest >> 1, power + 1
    return out ^ more


def word_payloads(texts: list[str]) -> list[np.ndarray]:
    """CRC and length of every word of every text; words are what stands between spaces."""
    automaton = ahocorasick.Automaton()
    for word in {word for text in texts for word in text.split(" ")}:
        if word:
            automaton.add_word(f" {word} ", zlib.crc32(word.encode("latin-1")) << int(_LENGTH_BITS) | len(word))
    if not len(automaton):
        return [np.zeros(0, np.uint64)] * len(texts)
    automaton.make_automaton()
    return [np.fromiter(map(itemgetter(1), automaton.iter(text)), np.uint64) for text in texts]


def run_hashes(payloads: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of every run of one to three words, joined by one space, of texts with so many ``words`` each; and
    the number of runs of each text."""
    crc = (payloads >> _LENGTH_BITS).astype(np.uint32)
    length = (payloads & np.uint64(2**32 - 1)).astype(np.int64)
    left = np.repeat(np.cumsum(words), words) - np.arange(len(crc))  # words from here to the end of the text
    runs = np.zeros((len(crc), _RUN_WORDS), np.uint32)
    runs[:, 0] = crc
    for more in range(1, min(_RUN_WORDS, len(crc))):
        spaced = appended(runs[:-more, more - 1], _SPACE, np.ones(len(crc) - more, np.int64))
        runs[:-more, more] = appended(spaced, crc[more:], length[more:])
    count = np.minimum(left, _RUN_WORDS)
    return runs[np.arange(_RUN_WORDS) < count[:, None]], np.array([part.sum() for part in np.split(count, np.cumsum(words)[:-1])], np.int64)


def text_features(table: DataFrame, id_col: str, buckets: int = BUCKETS) -> DataFrame:
    """Buckets of every feature of every whole text: ``id_col``, ``n_words`` and ``features``, two bytes each.

    Only A-Z are lower-cased; a word is a run of a-z, 0-9 and characters beyond ASCII. A NULL text has no words.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError(f"the number of buckets must lie between 1 and 65536, got {buckets}")

    def scan(batches) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            data, bounds = utf8(chunk["text"])
            plain = _WORDS[data].tobytes().decode("latin-1")  # one character for each byte
            found = word_payloads([f" {plain[a:b]} " for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())])
            words = np.array([len(f) for f in found], np.int64)
            runs, counts = run_hashes(np.concatenate(found), words)
            ends = np.append(0, np.cumsum(counts)).tolist()
            features = (runs % np.uint32(buckets)).astype("<u2")
            packed = [features[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([chunk[id_col], pa.array(words), pa.array(packed, pa.binary())], names=[id_col, "n_words", "features"])

    kind = table.schema[id_col].dataType.simpleString()
    return table.select(id_col, "text").mapInArrow(scan, f"{id_col} {kind}, n_words long, features binary")


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = utf8(column)
    return data.view("<u2"), bounds // 2


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket; every task adds up its own, and one number for each bucket reaches the driver."""

    def count(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_buckets(batch["features"])[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier each bucket is in the target, rounded down; counts start at one."""
    every, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratio = lambda s, t: (float(t) + 1) * every / ((float(s) + 1) * wanted)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resemblance(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Number of features and sum of their gains for every row of ``features``, as ``n_features`` and ``weight``."""
    shared = features.sparkSession.sparkContext.broadcast(gains)
    id_col = features.columns[0]

    def weigh(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, bounds = _buckets(batch["features"])
            total = np.append(0, np.cumsum(shared.value[buckets]))
            columns = [batch[id_col], batch["n_words"], pa.array(np.diff(bounds)), pa.array(total[bounds[1:]] - total[bounds[:-1]])]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "n_words", "n_features", "weight"])

    kind = features.schema[id_col].dataType.simpleString()
    return features.mapInArrow(weigh, f"{id_col} {kind}, n_words long, n_features long, weight long")


def importance_sample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Weigh every document and draw ``percent`` of those with at least ``least_words`` words.

    ``documents`` needs doc_id and text, ``target`` text. Returns doc_id, n_features, ``weight``, ``score`` and ``rank``:
    1, 2, 3 and so on for drawn documents by falling score, then doc_id, else NULL. The noise in a score depends
    on ``seed`` and doc_id alone, so a rerun draws the same documents and rows with a repeated doc_id share their
    noise; a missing doc_id counts as empty text there and comes first among equal scores.
    """
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "features")
    text_features(documents, "doc_id", buckets).write.parquet(folder)  # read twice: counted, then weighed
    features = spark.read.parquet(folder)
    wanted = bucket_counts(text_features(target.select(F.lit(0).alias("item"), "text"), "item", buckets), buckets)
    weighed = resemblance(features, bucket_gains(bucket_counts(features, buckets), wanted))

    noise = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(noise, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    eligible = F.col("n_words") >= least_words
    drawn = features.where(eligible).count() * percent // 100
    scored = weighed.select("doc_id", "n_features", "weight", score.alias("score"), eligible.alias("eligible"))
    placed = numbered(scored, [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()])
    rank = F.when(F.col("eligible") & (F.col("place") < drawn), F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))

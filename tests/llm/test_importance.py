"""Importance resampling against plain counting of word runs."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from frauddesk.llm.importance import appended, importance_sample, text_features


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def features(text, buckets):
    words = re.findall("[a-z0-9\x80-\U0010ffff]+", lowered(text))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(documents, target, percent, least_words, buckets):
    own = [features(text, buckets) for _, text in documents]
    corpus = collections.Counter(f for _, found in own for f in found)
    wanted = collections.Counter(f for text in target for f in features(text, buckets)[1])
    every, all_wanted = corpus.total() + buckets, wanted.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * every / ((corpus[b] + 1) * all_wanted)))
    rows = []
    for (doc_id, _), (words, found) in zip(documents, own):
        drawn = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows.append([words < least_words, -(weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))), doc_id is not None, doc_id or 0, len(found), weight])
    count = percent * sum(not row[0] for row in rows) // 100
    for rank, row in enumerate(sorted(rows), 1):
        yield row[3] if row[2] else None, row[4], row[5], -row[1], rank if rank <= count else None


def test_sample_equals_plain_counts(spark):
    rng = random.Random(3)
    words = ["alpha", "Beta", "été", "x" * 70, "9", "z" * 700, "delta", " ", "nb sp"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "  ", ", ", "\n"]) for _ in range(n))
    documents = [(i, text(rng.randrange(60))) for i in range(300)] + [(400, None), (401, ""), (402, "?!"), (None, text(30)), (5, text(40)), (403, text(30_000))]
    target = [text(12) + "alpha alpha alpha", None, ""]
    table = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, rank string").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    key = lambda row: tuple(str(v) for v in row)
    found = importance_sample(table, wanted, percent=20, least_words=10, buckets=50).collect()
    assert sorted(map(tuple, found), key=key) == sorted(expected(documents, target, 20, 10, 50), key=key)


def test_documents_like_the_target_are_drawn_more_often(spark):
    rng = random.Random(4)
    text = lambda words: " ".join(rng.choice(words) for _ in range(30))
    sport, law = ["goal", "match", "team", "win", "coach"], ["court", "judge", "appeal", "clause", "law"]
    documents = spark.createDataFrame([(i, text(sport if i % 10 else law)) for i in range(1000)], "doc_id long, text string")
    wanted = spark.createDataFrame([(text(law),) for _ in range(50)], "text string")
    drawn = [r["doc_id"] for r in importance_sample(documents, wanted).where("rank IS NOT NULL").collect()]
    assert len(drawn) == 50 and all(i % 10 == 0 for i in drawn)


def test_crc_of_joined_texts():
    parts = [(b"a", b""), (b"one", b" two"), (b"x" * 100, b"y" * 63), (b"q", b"z" * 100_001)]
    crc = lambda side: np.array([zlib.crc32(p[side]) for p in parts], np.uint32)
    joined = appended(crc(0), crc(1), np.array([len(b) for _, b in parts]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_empty_tables_and_bucket_limits(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sample(none, none).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert tuple(importance_sample(one, none).first())[:2] == (1, 3)
    with pytest.raises(ValueError):
        text_features(one, "doc_id", 1 << 17)

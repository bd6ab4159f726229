"""Secrets found by fixed patterns and by character models. All keys and passwords here are made up for the tests."""

from __future__ import annotations

import random
import re
import string

import pytest

from frauddesk.llm.leaked_secrets import fit_secrets, find_secrets
from frauddesk.llm.queries import leaked_secrets

PATTERNS = {
    "assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""", re.I | re.A, 6),
    "access": ("(?P<value>AKIA[A-Z0-9]+)", 0, 20),
    "hex": ("(?P<value>[0-9a-f]+)", 0, 24),
}


def plain(text):
    found = []
    for order, (kind, (pattern, flags, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text or "", flags) if len(m["value"]) >= least]
    return [(a, kind, b) for a, _, b, kind in sorted(found)]


def spans(row, column):
    return [tuple(span) for span in row[column]]


def ordinary(rng):
    parts = ["transaction", "Ledger", "review", "HTTP", "client", "2021", "part", "Merchant", "v2", "index", "user"]
    return rng.choice(["_", "-", "/", ""]).join(rng.choice(parts) for _ in range(rng.randrange(1, 5)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    corpus = [(i, " ".join(ordinary(rng) for _ in range(200))) for i in range(200)]
    return fit_secrets(spark.createDataFrame(corpus, "doc_id long, text string"))


def test_fixed_patterns_equal_plain_search(spark, model):
    rng = random.Random(2)
    pieces = ["password", "PassWd", "api_key", "API", "key", "toKen", "token", "=", ":", " ", '"', "'", "é", "AKIA", "AKIAB2", "0af9", "deadbeef" * 3, "Z9", "hunter22", "."]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(3000)] + [None, "", "token=" + "a1" * 40_000]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for row in find_secrets(documents, model).collect():
        assert spans(row, "base") == plain(texts[row["doc_id"]])
        assert [s for s in spans(row, "spans") if s[1] != "random"] == spans(row, "base")


def test_random_keys_are_told_from_identifiers(spark, model):
    rng = random.Random(3)
    alphabets = ["0123456789ABCDEF", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "-_"]
    keys = ["".join(rng.choice(a) for _ in range(32)) for a in alphabets for _ in range(200)]
    names = ["-".join(ordinary(rng) for _ in range(3)) for _ in range(2000)]
    texts = [f"ünder {word}, then" for word in keys + names]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: spans(row, "spans") for row in find_secrets(documents, model).collect()}
    caught = sum(found[i] == [(6, "random", 6 + len(key))] for i, key in enumerate(keys))
    assert caught >= 0.99 * len(keys)
    assert sum(bool(found[i]) for i in range(len(keys), len(texts))) <= 2


def test_query_columns_and_empty_table(spark, scratch):
    rows = [(1, 'secret: "abcdef1"'), (2, None), (2, "AKIA" + "Q7" * 8 + " " + "0a" * 12)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents.write.parquet(f"{scratch}/full/documents.parquet")
    found = sorted((r["doc_id"], r["n_assign"], r["n_access"], r["n_hex"], r["spans"]) for r in leaked_secrets(spark, f"{scratch}/full").collect())
    assert found == [(1, 1, 0, 0, "assign:0:16"), (2, 0, 0, 0, ""), (2, 0, 1, 1, "access:0:20,hex:21:45")]
    documents.where("doc_id > 2").write.parquet(f"{scratch}/none/documents.parquet")
    assert leaked_secrets(spark, f"{scratch}/none").count() == 0

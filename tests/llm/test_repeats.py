"""Repeated passages, repeated bytes and near duplicates against brute-force versions."""

from __future__ import annotations

import random
from math import comb

import numpy as np
import pytest

from frauddesk.llm.byte_repeats import suffix_ranks, without_repeated_bytes
from frauddesk.llm.components import components
from frauddesk.llm.near_duplicates import DISTANCE, SYMBOLS, near_duplicate_groups
from frauddesk.llm.passages import without_repeated_passages

SCHEMA = "doc_id long, text string, start int, minimiser string"


def odd_texts() -> dict[int, str | None]:
    """Made-up texts: NULL, empty, repeats of one word, copies, near copies, shared passages, one long text."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    shared, base = draw(14), draw(80)
    texts = {0: None, 1: "", 2: " \t\n", 3: "one two", 4: "One TWO", 5: "ha " * 60, 6: "ha " * 45, 7: "é ü " * 30}
    for i in range(8, 40):
        near = list(base)
        near[rng.randrange(80)] = "edit"
        texts[i] = " ".join(rng.choice([draw(60), base, near, draw(20) + shared + draw(20)]))
    texts[40] = "\n".join(draw(30_000))
    return texts


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in texts.items()], SCHEMA).repartition(5)


def test_passages_equal_brute_force(documents, texts):
    found = {r["doc_id"]: r for r in without_repeated_passages(documents, window_words=8, gram_words=3).collect()}
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 7):
            first.setdefault(tuple(words[i][j : j + 8]), i)
    assert len(found) == len(texts)
    for i, own in words.items():
        gone = set()
        for j in range(len(own) - 7):
            if first[tuple(own[j : j + 8])] < i:
                gone.update(range(j, j + 8))
        kept = b" ".join(w for j, w in enumerate(own) if j not in gone).decode()
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == (len(own), len(gone), kept)


def test_bytes_equal_brute_force(documents, texts):
    found = {r["doc_id"]: r for r in without_repeated_bytes(documents, window_bytes=20, gram_bytes=6).collect()}
    seen = set()
    for i in sorted(texts):
        own = (texts[i] or "").encode()
        gone = np.zeros(len(own) + 1, bool)
        for j in range(len(own) - 19):
            if own[j : j + 20] in seen:
                gone[j : j + 20] = True
            seen.add(own[j : j + 20])
        kept = bytes(b for b, g in zip(own, gone) if not g)
        spans = int((gone[:-1] & ~np.append(False, gone[:-1])[:-1]).sum())
        got = found[i]
        assert (got["n_bytes"], got["n_removed"], got["n_spans"], bytes(got["kept"])) == (len(own), int(gone.sum()), spans, kept)


def test_suffix_ranks_follow_byte_order():
    data = np.frombuffer(b"banana bandana\x00\x00banana", np.uint8)
    ranks = suffix_ranks(data, None, 12).tolist()
    prefixes = [bytes(data[i : i + 12]).ljust(12, b"\0") for i in range(len(data))]
    assert ranks == [sorted(set(prefixes)).index(p) for p in prefixes]


def test_near_duplicates_equal_all_pairs(documents, texts):
    found = {r["doc_id"]: r for r in near_duplicate_groups(documents, percent=85).collect()}
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(sets) - 5


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(9, 8), (5, 39), (3, 3)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in [5, *range(7, 40)]}}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert without_repeated_passages(empty).count() == 0
    assert without_repeated_bytes(empty).count() == 0
    assert near_duplicate_groups(empty).count() == 0


def test_signatures_miss_hardly_any_pair_of_the_least_similarity_allowed():
    missed = sum(comb(SYMBOLS, k) * 0.2**k * 0.8 ** (SYMBOLS - k) for k in range(DISTANCE + 1, SYMBOLS + 1))
    assert missed < 1 / 250_000

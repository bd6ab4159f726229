"""Fingerprints, mixing, decontamination, personal data and the trained models on small made-up rows."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from frauddesk.llm.decontamination import benchmark_hits, without_benchmark
from frauddesk.llm.fingerprints import fingerprint_documents, winnow
from frauddesk.llm.graded_quality import fit_grades, grade_documents
from frauddesk.llm.language_id import fit_language_model, identify_languages
from frauddesk.llm.masked_lm import CONTEXT, FREQUENT, PLACES, RARE, score_documents, train_network, words_of
from frauddesk.llm.mixing import mix_sources
from frauddesk.llm.personal_data import estimate, fit_secrets, find_personal_data, pattern_spans, redact


def table(spark, texts, extra=()):
    return spark.createDataFrame([(i, t, *e) for i, (t, *e) in enumerate(texts)], ", ".join(["doc_id long, text string", *extra]))


def test_fingerprints_meet_the_match_guarantee_and_follow_doc_id(spark):
    rng = random.Random(1)
    text = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared = text(79)
    one, other = text(200) + shared + text(150), text(90) + shared + text(10)
    _, hashes, positions = winnow([one, other])
    assert set(hashes[: (positions[1:] < positions[:-1]).argmax() + 1]) & set(hashes[(positions[1:] < positions[:-1]).argmax() + 1 :])
    rows = [one, None, "", "ab", one, text(3000)] + [text(rng.randrange(200)) for _ in range(60)]
    found = {r["doc_id"]: r for r in fingerprint_documents(table(spark, [(t,) for t in rows]).repartition(7)).collect()}
    assert len(found) == len(rows) and found[0]["fingerprint"] == found[4]["fingerprint"]
    for i, own in enumerate(rows):
        own, after = own or "", rows[(i + 1) % len(rows)] or ""
        cut = len(own) // 4
        edited = own[: len(own) - cut] + after[:cut]
        expected = spark.sql("SELECT 1").select(F.sha2(F.lit(edited), 256)).first()[0] if i < 6 else found[i]["edited_sha256"]
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(own), expected)
        assert 0 <= found[i]["near_next"] <= 1 and 0 <= found[i]["near_edited"] <= 1


def test_mix_meets_targets_and_repeats_no_document_too_often(spark):
    rng = random.Random(2)
    rows = [("w " * rng.randrange(1, 400), rng.choice(["a", "b", "b", "b", "c", None])) for _ in range(600)] + [(None, "a"), ("", "z")]
    documents = table(spark, rows, ["source string"])
    mixed = mix_sources(documents, shard_words=20_000, block_words=8)
    found = mixed.collect()
    assert len(found) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    sizes, taken, target = {}, {}, {}
    for r in found:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = dict(zip(order, [5, 2, 1, 5, 2]))
    expected, open_, left = {}, set(order), sum(sizes.values())
    while True:
        total = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / total > 3 * sizes[s]}
        if not over:
            expected |= {s: left * weights[s] / total for s in open_}
            break
        expected |= {s: 3 * sizes[s] for s in over}
        left, open_ = left - sum(3 * sizes[s] for s in over), open_ - over
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 8 * 6 for s in order)
    assert sorted(found) == sorted(mix_sources(documents.repartition(3), shard_words=20_000, block_words=8).collect())


def test_benchmark_hits_equal_brute_force(spark):
    rng = random.Random(4)
    draw = lambda n: [rng.choice("abcdefg") for _ in range(n)]
    items = [draw(rng.choice([1, 2, 4, 6, 9])) if i else ["solo"] for i in range(12)] + [[]]
    texts = [" ".join(draw(rng.randrange(40))).upper() + rng.choice(["", "! solo?", "."]) for _ in range(60)] + [None, ""]
    benchmark = spark.createDataFrame([(i, ", ".join(w)) for i, w in enumerate(items)] + [(99, None)], "item_id long, text string")
    for block_chars in (10**6, 40):
        found = {r["doc_id"]: r for r in benchmark_hits(table(spark, [(t,) for t in texts]), benchmark, 4, block_chars).collect()}
        for i, text in enumerate(texts):
            words, hit, ids = re.findall("[a-z]+", (text or "").lower()), set(), set()
            for item, own in enumerate(items):
                n = min(4, len(own))
                windows = {tuple(own[j : j + n]) for j in range(len(own) - n + 1)} if own else set()
                for j in range(len(words) - n + 1):
                    if tuple(words[j : j + n]) in windows:
                        hit.update(range(j, j + n))
                        ids.add(str(item))
            assert {k for h in found[i]["hits"] for k in range(h["start"], h["stop"])} == hit
            assert (found[i]["n_words"], set(found[i]["items"])) == (len(words), ids)


def test_benchmark_passages_are_cut_out(spark):
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    documents = table(spark, [("Éa x, Alpha beta-gamma DELTA! y z w v",), ("alpha beta gamma delta",), ("clean text",), (None,)])
    assert dict(without_benchmark(documents, benchmark, 4).collect()) == {0: "Éa x, ! y z w v", 2: "clean text", 3: None}


def test_patterns_of_personal_data():
    # made-up addresses and numbers
    text = "é a.b@c.de@f.gh 1.2.3.4.5.6.7.8 300.1.1.1, 4111 1111-1111 1111 +1 (017) 555-7713. x@y"
    found = [(text[a:b], k) for a, k, b in pattern_spans(text)]
    assert found == [("a.b@c.de", 0), ("1.2.3.4", 1), ("5.6.7.8", 1), ("4111 1111-1111 1111", 2), ("+1 (017) 555-7713", 3)]


def test_secrets_are_learned_and_redacted(spark):
    rng = random.Random(5)
    token = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))  # made up for the test
    texts = [(f'set token = "{token()}" and go',) for _ in range(40)] + [(f"see version part-number-{i:08d}-x",) for i in range(40)] + [(None,), ("",)]
    documents = table(spark, texts)
    model = fit_secrets(documents)
    kinds = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in find_personal_data(documents, model).collect()}
    assert all(kinds[i] == (["secret"] if i < 40 else []) for i in kinds)
    cleaned = dict(redact(documents, model).collect())
    assert cleaned[0] == 'set token = "<secret>" and go' and cleaned[80] is None and cleaned[41] == texts[41][0]


def test_unreliable_labeler_is_found_out():
    votes = np.array([[1, 1, 1], [1, 1, 0], [0, 0, 1], [0, 0, 0]])
    belief, accuracy = estimate(votes, np.array([50.0, 50.0, 50.0, 50.0]))
    assert accuracy[0] > 0.9 > 0.7 > accuracy[2] and belief[1] > 0.5 > belief[2]


def test_languages_grades_and_scores_hold_out(spark):
    rng = random.Random(6)
    sounds = {"aa": ["the", "ing", "and", "ly"], "bb": ["ung", "sch", "ein", "zu"]}
    word = lambda lang: "".join(rng.choice(sounds[lang]) for _ in range(rng.randrange(1, 4)))
    rows = []
    for i in range(400):
        lang, grade = rng.choice(["aa", "bb"]), rng.randrange(3)
        words = [word(lang) for _ in range(40)] + [["vile", "dull", "fine"][grade]] * 2
        rng.shuffle(words)
        rows.append((" ".join(words), lang if i % 17 else None, grade))
    documents = table(spark, rows + [(None, "aa", None), ("12 34 !", "bb", None), ("", None, 1)], ["lang string", "grade int"])
    known = documents.where("doc_id % 2 = 0")
    languages = {r["doc_id"]: r for r in identify_languages(documents, fit_language_model(known)).collect()}
    assert all(languages[i]["lang_pred"] == row[1] for i, row in enumerate(rows) if row[1])
    assert [languages[i]["lang_pred"] for i in (400, 401, 402)] == ["und"] * 3
    grades = {r["doc_id"]: r["expected_grade"] for r in grade_documents(documents, fit_grades(documents, known)).collect()}
    assert sum(abs(grades[i] - row[2]) < 0.5 for i, row in enumerate(rows)) > 380 and len(grades) == 403
    scores = {r["doc_id"]: r for r in score_documents(documents, train_network(documents)).collect()}
    assert (scores[400]["n_tokens"], scores[400]["log_likelihood"], scores[400]["mean_log_likelihood"]) == (0, 0.0, None)
    assert all(scores[i]["log_likelihood"] < 0 for i in range(400))


def test_every_word_of_a_text_is_learned_from(spark):
    documents = table(spark, [("red green blue grey " * 2000,)] * 40).coalesce(1)
    for rounds in (1, 2, 4):
        score = score_documents(documents, train_network(documents, rounds=rounds)).first()
        assert score["mean_log_likelihood"] > -0.5, rounds


def test_word_scores_equal_a_plain_loop_and_beat_word_counts(spark):
    rng = random.Random(8)
    follows = {f"w{i}": [f"w{(7 * i + k) % 9000}" for k in range(2)] for i in range(9000)}  # more words than have a cell of their own

    def text(n):
        words = [f"w{rng.randrange(9000)}"]
        while len(words) < n:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    documents = table(spark, [(text(rng.randrange(1, 400)),) for _ in range(300)] + [("Unseen w1 words",), (None,), ("",)])
    model = train_network(documents.where("doc_id < 300"))
    network, counts = model.network, {r["word"]: r["n"] for r in model.vocabulary.collect()}
    assert len(counts) > FREQUENT
    shared = [0.5] * RARE
    for word, n in counts.items():
        if word not in network.frequent:
            shared[word % RARE] += n + 0.5
    power = lambda x: 2 ** math.floor(x) * (1 + x - math.floor(x))

    def share(weights, hidden, chosen):
        scores = hidden @ weights
        values = [power(x) for x in scores]
        return values[chosen] / sum(values)

    found = {r["doc_id"]: r for r in score_documents(documents.repartition(5), model).collect()}
    assert len(found) == 303 and found[301]["log_likelihood"] == found[302]["log_likelihood"] == 0
    for i, row in enumerate(documents.where("doc_id IN (0, 1, 2, 3, 300)").orderBy("doc_id").collect()):
        data = np.frombuffer(row["text"].encode(), np.uint8)
        words, _ = words_of(data, np.array([0, len(data)]))
        kind, cell, seen = network.places(words)
        total = 0.0
        for at, word in enumerate(words.tolist()):
            around = [seen[at + p] if 0 <= at + p < len(words) else CONTEXT - 1 for p in PLACES]
            hidden = np.append(np.tanh(sum(t[c] for t, c in zip(network.inner, around))), 1)
            total += math.log(share(network.outer, hidden, kind[at]) * share(network.cells[kind[at]], hidden, cell[at]))
            if word not in network.frequent:
                total += math.log((counts.get(word, 0) + 0.5) / shared[word % RARE])
        assert found[row["doc_id"]]["log_likelihood"] == pytest.approx(total, rel=1e-3), i


def test_neighbours_tell_equally_frequent_words_apart(spark):
    pairs = [(f"left{i}", f"right{i}") for i in range(40)]  # every word is equally frequent
    rng = random.Random(9)
    text = lambda: " ".join(" ".join(rng.choice(pairs)) for _ in range(400))
    documents = table(spark, [(text(),) for _ in range(500)]).coalesce(2)
    held_out = table(spark, [(text(),) for _ in range(20)])
    means = [r["mean_log_likelihood"] for r in score_documents(held_out, train_network(documents, rounds=4)).collect()]
    assert sum(means) / len(means) > -math.log(80) + 0.7


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, grade int")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (
        fingerprint_documents(empty),
        mix_sources(empty),
        benchmark_hits(empty, items),
        find_personal_data(empty, fit_secrets(empty)),
        identify_languages(empty, fit_language_model(empty)),
        grade_documents(empty, fit_grades(empty, empty)),
        score_documents(empty, train_network(empty)),
    ):
        assert found.count() == 0

"""The corpus pipeline on small made-up tables: clean documents stay, and each stage's decision takes effect."""

from __future__ import annotations

import random

import corpus_pipeline

#: Columns of a document, and others named like columns that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, size string, hits int, lang_pred int"


def written(spark, folder: str, rows: list[tuple], items: list[tuple]) -> str:
    full = [(i, t, lang, source, len(t or ""), "x", None, 1, 2) for i, t, lang, source in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    item, base = prose(20), prose(200)
    clean = [(i, prose(rng.randrange(20, 120)), rng.choice(["en", "de", None]), rng.choice(["web", "books", None])) for i in range(60)]
    rows = clean + [
        (100, base, "en", "web"),
        (101, base, "en", "books"),
        (102, base + " more", None, None),
        (103, None, "en", "web"),
        (104, "", "en", "web"),
        (105, "12 34 !!", None, "web"),
        (106, f"{prose(60)} {item} {prose(60)}", "en", "web"),
        (107, item, "en", "web"),
        (108, f"{prose(30)} write to someone@example.org {prose(30)}", "en", "books"),
    ]
    folder = written(spark, scratch, rows, [("i1", item), ("i2", None), ("i3", "")])
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(kept) == {i for i, *_ in clean} | {100, 106, 108}

    documents = corpus_pipeline.numbered(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, documents, folder)
        assert left.columns == documents.columns and left.schema["n_chars"].dataType == documents.schema["n_chars"].dataType, name
    left = {r["doc_id"]: r for r in corpus_pipeline.decontaminated(spark, documents, folder).collect()}
    assert item not in left[106]["text"] and left[106]["n_chars"] == len(left[106]["text"]) and 107 not in left
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.redacted(spark, documents, folder).collect()}
    assert "someone@example.org" not in left[108] and left[0] == clean[0][1]


def prose_of(seed: int):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(3, 9))) for _ in range(3000)]
    return lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))


def test_repeated_rows_leave_one_and_missing_ids_stay(spark, scratch):
    prose = prose_of(7)
    again, missing, shared = (7, prose(50), "en", "web"), [(None, prose(40), "en", "web") for _ in range(2)], [(8, prose(40), "en", "web") for _ in range(2)]
    folder = written(spark, scratch, [again] * 3 + missing + shared + [(None, again[1], "en", "web")], [])
    assert sorted(str(r["doc_id"]) for r in corpus_pipeline.run(spark, folder).collect()) == ["7", "8", "8", "None", "None"]


def test_unlearned_languages_go_and_unlabelled_texts_stay(spark, scratch):
    prose = prose_of(8)
    greek = prose(60).translate({ord(a): ord(a) - ord("a") + ord("α") for a in "abcdefghijklmnop"})  # made-up words
    clean = [(i, prose(20 + i % 50), "en", "web") for i in range(250)]
    ids = lambda rows, name: {r["doc_id"] for r in corpus_pipeline.identified(spark, spark.read.parquet(f"{written(spark, f'{scratch}/{name}', rows, [])}/documents.parquet"), "").collect()}
    assert ids([*clean, (900, greek, None, "web")], "labelled") == set(range(250))
    assert ids([(i, t, None, s) for i, t, _, s in [*clean[:5], (900, greek, None, "web"), (901, "12 !", None, "web")]], "unlabelled") == {0, 1, 2, 3, 4, 900}


def test_the_last_stage_gives_the_taken_text(spark, scratch):
    prose = prose_of(9)
    rows = [(i, prose(40 if i < 4 else 45), "en", "books" if i < 4 else "web") for i in range(40)]
    found = corpus_pipeline.run(spark, written(spark, scratch, rows, [])).collect()
    assert len(found) == 40 and {r["taken"] for r in found if r["source"] == "books"} == {120}
    for r in found:
        assert sum(len(t.split()) for t in r["texts"]) == r["taken"] and all(t in rows[r["doc_id"]][1] for t in r["texts"])
    assert any(0 < r["taken"] < 45 for r in found if r["source"] == "web")


def test_an_empty_table_of_documents_gives_an_empty_mix(spark, scratch):
    assert corpus_pipeline.run(spark, written(spark, scratch, [], [])).count() == 0

"""Training samples stay within their limits when many rows share a doc_id."""

from __future__ import annotations

from frauddesk.llm.graded_quality import fit_grades, grade_documents
from frauddesk.llm.language_id import fit_language_model, identify_languages

WORDS = {"aa": "the thing and the other thing", "bb": "und schon wieder ein Zug zu viel"}


def test_rows_that_share_an_id_count_once_in_training(spark):
    rows = [(7, WORDS["aa"], "aa", 1)] * 500 + [(i, f"{WORDS[lang]} {i}", lang, int(lang == "bb")) for i in range(100, 160) for lang in ("aa", "bb")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, grade int")
    model = fit_language_model(documents, per_language=40, landmarks=500)
    assert len(model.landmarks) == 80
    found = identify_languages(documents, model)
    assert found.count() == len(rows) and {r["lang_pred"] for r in found.where("doc_id = 7").collect()} == {"aa"}
    graded = grade_documents(documents, fit_grades(documents, documents))
    assert graded.count() == len(rows)

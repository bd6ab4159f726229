"""Rows without a doc_id get a defined result from every operator that orders or joins by it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frauddesk.llm.byte_repeats import without_repeated_bytes
from frauddesk.llm.fingerprints import fingerprint_documents
from frauddesk.llm.near_duplicates import near_duplicate_groups
from frauddesk.llm.passages import without_repeated_passages

PASSAGE = " ".join(f"word{i}" for i in range(60))


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("remove", [without_repeated_passages, without_repeated_bytes])
def test_texts_without_an_id_lose_nothing_and_take_nothing(spark, remove):
    found = remove(table(spark, [(None, PASSAGE), (None, PASSAGE), (None, None), (3, "x " + PASSAGE), (5, PASSAGE + " y")])).collect()
    removed = sorted((r["doc_id"] or 0, r["n_removed"]) for r in found)
    assert removed[:4] == [(0, 0), (0, 0), (0, 0), (3, 0)] and removed[4][1] >= 60


def test_texts_without_an_id_join_the_group_of_their_equal(spark):
    found = near_duplicate_groups(table(spark, [(None, PASSAGE), (None, "quite another text of seven words"), (None, None), (9, PASSAGE), (4, PASSAGE + " z")]))
    groups = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["n_shingles"]) for r in found.collect())
    assert groups == [(0, 0, 0), (0, 0, 2), (0, 4, 56), (4, 4, 57), (9, 4, 56)]


def test_fingerprints_without_any_id(spark):
    texts = [None, "b" * 90, "a" * 90, "a" * 90]
    found = fingerprint_documents(table(spark, [(None, t) for t in texts]).repartition(3)).collect()
    edited = {"", "a" * 90, "a" * 68 + "b" * 22, "b" * 90}  # after the last text comes the first, the missing one
    assert sorted(r["n_chars"] for r in found) == [0, 90, 90, 90]
    digests = {spark.range(1).select(F.sha2(F.lit(t).cast("binary"), 256)).first()[0] for t in edited - {"b" * 90}}
    assert digests <= {r["edited_sha256"] for r in found}
    assert len(fingerprint_documents(table(spark, [(None, "one")])).collect()) == 1

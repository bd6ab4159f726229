"""The corpus operators applied to whole tables of a folder, one function for each.

Every function takes a session and a folder holding ``documents.parquet`` (doc_id, text, lang, source) and, where
needed, ``benchmark.parquet`` or ``labels.parquet``, and returns one row per document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frauddesk.llm.byte_repeats import without_repeated_bytes
from frauddesk.llm.decontamination import benchmark_hits
from frauddesk.llm.fingerprints import fingerprint_documents
from frauddesk.llm.graded_quality import fit_grades, grade_documents
from frauddesk.llm.importance import importance_sample
from frauddesk.llm.language_id import fit_language_model, identify_languages
from frauddesk.llm.leaked_secrets import find_secrets
from frauddesk.llm.leaked_secrets import fit_secrets as fit_token_model
from frauddesk.llm.manifest import build_manifest, folded, prove_rows, row_digest
from frauddesk.llm.masked_lm import score_documents, train_network
from frauddesk.llm.mixing import mix_sources
from frauddesk.llm.near_duplicates import near_duplicate_groups
from frauddesk.llm.passages import without_repeated_passages
from frauddesk.llm.personal_data import fit_secrets, find_personal_data
from frauddesk.sources.tables import read_table


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowing fingerprints of every document and an edited copy, with their likeness."""
    return fingerprint_documents(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document so that sources weigh 5, 2, 1, repeating."""
    taken = mix_sources(read_table(spark, folder, "documents"), weights=(5, 2, 1), max_repeats=3)
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def _span_columns(kinds: tuple[str, ...]) -> list[Column]:
    """Number of base spans of each kind, a digest of all base spans, and all spans as text."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return [*map(count, kinds), _sha256(joined("base")).alias("base_sha256"), joined("spans").alias("spans")]


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    documents = read_table(spark, folder, "documents")
    found = find_personal_data(documents, fit_secrets(documents))
    return found.select("doc_id", *_span_columns(("email", "ip", "card", "phone")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    documents = read_table(spark, folder, "documents")
    return score_documents(documents, train_network(documents))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left after removing passages of 50 words that an earlier document has too."""
    left = without_repeated_passages(read_table(spark, folder, "documents"), window_words=50)
    return left.select("doc_id", "n_words", "n_removed", _sha256("kept").alias("kept_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(documents, fit_language_model(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a passage of ten words of a benchmark item."""
    found = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window_words=10)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    items = F.array_sort("items")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), _sha256(F.array_join(items, ",")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left after removing strings of 100 bytes that also start earlier in the corpus."""
    left = without_repeated_bytes(read_table(spark, folder, "documents"), window_bytes=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_grades(spark: SparkSession, folder: str, least_probability: float = 0.75) -> DataFrame:
    """Expected grade of every document, and whether to keep it.

    Rated documents have grade 0 if toxic, 1 if of low quality, else 2. A document is kept if it is not
    toxic with at least ``least_probability``.
    """
    documents = read_table(spark, folder, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("toxic") == 0) & (F.col("quality") == 1), 2)
    ratings = read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    graded = grade_documents(documents, fit_grades(documents, ratings))
    tail = lambda k: F.coalesce(F.try_element_at("tails", F.lit(k)), F.lit(0.0))
    return graded.select("doc_id", "expected_grade", tail(1).alias("p_not_toxic"), tail(2).alias("p_good"), (tail(1) >= least_probability).alias("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=5, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a Merkle manifest, and whether its proof notices that capitals were lost.

    A fifth of the documents, chosen by a hash of doc_id, are checked with A-Z lower-cased; ``verified`` is false for
    those of them that had any.
    """
    documents = read_table(spark, folder, "documents")
    digest = lambda text: row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    changed = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rows = documents.select("doc_id", "source", digest(F.col("text")).alias("digest"), F.when(changed, digest(lowered)).alias("changed"))
    proved = prove_rows(build_manifest(rows))
    proof = F.sha2(F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)
    found = proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof.alias("proof_sha256"), folded(F.coalesce("changed", "digest"), F.col("steps")).alias("folded_root")
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Likeness of every document to the benchmark's texts, and the 5 percent drawn by it."""
    return importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=5, least_words=20)


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by fixed pattern, and all spans as text."""
    documents = read_table(spark, folder, "documents")
    found = find_secrets(documents, fit_token_model(documents))
    return found.select("doc_id", *_span_columns(("assign", "access", "hex")))

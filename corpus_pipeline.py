"""Clean a table of documents for language-model training, stage by stage.

``run(spark, folder)`` reads ``documents.parquet`` and ``benchmark.parquet`` of a folder, applies ``STAGES`` in order, each to
all that the one before kept, and returns the mix of the last. The first stage numbers the rows, and all
stages tell rows apart by that number, so repeated and missing doc_ids do no harm. Every stage is written as Parquet under the
shared checkpoint folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frauddesk.llm.decontamination import without_benchmark
from frauddesk.llm.language_id import fit_language_model, identify_languages
from frauddesk.llm.mixing import mix_sources, with_taken_texts
from frauddesk.llm.near_duplicates import near_duplicate_groups
from frauddesk.llm.personal_data import fit_secrets, redact
from frauddesk.plans.storage import new_run_folder
from frauddesk.sources.tables import read_table


#: Column with the number of each row.
KEY = "row_key"


def numbered(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Give every row a number of its own, written once so that each later read finds the same."""
    folder = new_run_folder(spark, "numbered")
    documents.withColumn(KEY, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def _by_key(documents: DataFrame) -> DataFrame:
    """``documents`` as the operators take them, with the row's number as doc_id."""
    return documents.withColumn("doc_id", F.col(KEY))


def _with_text(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """``documents`` in ``texts``, with the text and length from there."""
    others = documents.drop("text", "n_chars").join(texts.withColumnRenamed("doc_id", KEY), KEY)
    return others.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(documents.columns)


def identified(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Number the rows, and keep texts that resemble a language of the labelled ones.

    Texts without any letter go, as do missing ones. Without labels, every text with a letter stays.
    """
    documents = documents if KEY in documents.columns else numbered(spark, documents)
    found = identify_languages(_by_key(documents), fit_language_model(_by_key(documents)))
    return documents.join(found.where("familiar").select(F.col("doc_id").alias(KEY)), KEY, "left_semi").select(documents.columns)


def deduplicated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one row, that with the smallest doc_id, of each group of near duplicates; a missing doc_id comes last."""
    groups = near_duplicate_groups(_by_key(documents)).select(F.col("doc_id").alias(KEY), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", KEY))
    kept = groups.join(documents.select(KEY, "doc_id"), KEY).groupBy("component_id").agg(first.alias("first"))
    return documents.join(kept.select(F.col("first")[KEY].alias(KEY)), KEY, "left_semi").select(documents.columns)


def decontaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out; documents that are mostly benchmark go."""
    return _with_text(documents, without_benchmark(_by_key(documents), read_table(spark, folder, "benchmark")))


def redacted(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_text(documents, redact(_by_key(documents), fit_secrets(documents)))


def mixed(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The texts that the training mix takes from each document, as often as it takes them."""
    return with_taken_texts(mix_sources(documents, key=KEY), documents, KEY)


STAGES = [
    ("language identification", identified),
    ("near-duplicate removal", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("personal-data removal", redacted),
    ("source mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``: one row per kept document with the texts to train on."""
    out, documents = new_run_folder(spark, "corpus"), read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{out}/{number}")
        documents = spark.read.parquet(f"{out}/{number}")
    return documents

"""Typed scans of the delivered tables.

Types are bound by column name, never by position: a file with its columns in another order,
or with extra columns, gives the same typed rows. Codes such as ``05`` stay text, and times stay
zone-less.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frauddesk.schemas import (
    DICTIONARY_SCHEMA,
    REPORT_TYPES,
    SCORE_SCHEMA,
    TRANSACTION_TYPES,
)


def table_path(folder: str, name: str) -> str:
    """Location of a table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def cast_by_name(df: DataFrame, types: dict[str, T.DataType], keep_extra: bool = True) -> DataFrame:
    """Cast the named columns to their types, in the canonical order, keeping any others last.

    A missing column is an error. Casting text to a zone-less timestamp accepts a trailing
    ``Z`` and a ``T`` separator.
    """
    present = set(df.columns)
    missing = [c for c in types if c not in present]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    cols = [F.col(c).cast(t).alias(c) for c, t in types.items()]
    if keep_extra:
        cols += [F.col(c) for c in df.columns if c not in types]
    return df.select(*cols)


def read_csv_typed(spark: SparkSession, path: str, types: dict[str, T.DataType]) -> DataFrame:
    """Read a CSV file with a header as text and cast its columns by name.

    Schema inference is off on purpose: it would turn ``05`` into ``5``.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return cast_by_name(raw, types)


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered transactions with the ten typed columns."""
    return cast_by_name(read_table(spark, folder, "transactions"), TRANSACTION_TYPES, keep_extra=False)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud reports as ``(reportedTime, eventId)``."""
    return cast_by_name(read_table(spark, folder, "fraud_reports"), REPORT_TYPES, keep_extra=False)


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores given by deployed models as ``(eventId, modelName, score)``."""
    types = {f.name: f.dataType for f in SCORE_SCHEMA.fields}
    return cast_by_name(read_table(spark, folder, "model_scores"), types, keep_extra=False)


def read_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """A stored encoding dictionary as ``(feature, category, encoding)``."""
    types = {f.name: f.dataType for f in DICTIONARY_SCHEMA.fields}
    return cast_by_name(read_table(spark, folder, "encoding_dictionary"), types, keep_extra=False)

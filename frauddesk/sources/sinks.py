"""Writers for the library's outputs: Parquet tables, the JSON summary and the JSON dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DICTIONARY_JSON_TYPE = T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` to ``path`` as Parquet; returns the path. A path that holds data already is an error."""
    df.write.parquet(path)
    return path


def write_summary_json(summary: DataFrame, path: str) -> str:
    """Write a one-row summary as a single JSON object with its column names as fields."""
    summary.coalesce(1).write.option("ignoreNullFields", False).json(path)
    return path


def write_encoding_json(dictionary: DataFrame, path: str) -> str:
    """Write ``(feature, category, encoding)`` rows as JSON mapping feature to category to value.

    Each line is an object holding one category, ``{"mcc": {"5411": 0.21}}``; together they are the dictionary.
    So a feature with very many categories is written by many tasks, and never held as one object.
    """
    nested = F.create_map("feature", F.create_map("category", "encoding"))
    dictionary.select(F.to_json(nested).alias("value")).write.text(path)
    return path


def read_encoding_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary written by :func:`write_encoding_json` back into rows."""
    text = spark.read.text(path)
    nested = text.select(F.from_json("value", _DICTIONARY_JSON_TYPE).alias("d"))
    features = nested.select(F.explode("d").alias("feature", "m"))
    return features.select(
        "feature", F.explode("m").alias("category", "encoding")
    )

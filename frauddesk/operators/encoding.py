"""Cumulative-frequency encoding of categorical columns.

Categories of a feature are ordered by row count, most common first (ties by category), and
each is mapped to the running share of rows up to and including it, so the most common gets
``count / total`` and the rarest gets exactly 1.0. A missing value is the category ``NULL``
both when fitting and when applying.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frauddesk.functions.hashing import salted_hash
from frauddesk.operators.ranking import running_total
from frauddesk.schemas import NULL_CATEGORY


def category_of(column: str):
    """The column as text, with NULL shown as the category ``NULL``."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_CATEGORY))


def category_counts(df: DataFrame, column: str = "posEntryMode") -> DataFrame:
    """Rows per category of ``column``; NULL forms the category ``NULL``."""
    if column not in df.columns:
        raise ValueError(f"no column named {column!r}")
    return df.groupBy(category_of(column).alias("category")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def _long_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per input row and feature: ``(feature, category)``."""
    if not features:
        raise ValueError("the list of categorical features is empty")
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"no columns named {missing}")
    as_text = df.select(*[category_of(f).alias(f) for f in features])
    return as_text.unpivot([], list(features), "feature", "category")


def fit_frequency_encoding(df: DataFrame, features: Sequence[str] = ("posEntryMode",)) -> DataFrame:
    """Fit encodings of ``features`` on ``df``: ``(feature, category, row_count, encoding)``.

    All features are counted in one scan. The categories are then dealt over tasks by ranges of
    their order, taken from the data, so a feature with very many categories is never ordered in
    a single task, however alike their names and counts. The counts are checkpointed (eagerly) in
    the session's checkpoint folder, which fixes the ranges.
    """
    counts = (
        _long_categories(df, list(features))
        .groupBy("feature", "category")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    order = [F.col("row_count").desc(), F.col("category").asc()]
    counts = counts.repartitionByRange("feature", *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    running = running_total(counts, ["feature"], [(F.col("_range"), False)], order, ["row_count"], ["_running"])
    totals = counts.groupBy("feature").agg(F.sum("row_count").alias("_total"))
    return running.join(totals, "feature").select(
        "feature",
        "category",
        "row_count",
        (F.col("_running") / F.col("_total")).alias("encoding"),
    )


def lookup_table(dictionary: DataFrame, feature: str) -> DataFrame:
    """The ``(category, encoding)`` rows of one feature, one per category, so a lookup never
    multiplies rows.

    No broadcast is forced: a dictionary can be as large as the number of merchants. Spark
    broadcasts it when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``,
    and adaptive execution does so at run time from the measured size; larger ones are joined
    with a shuffle.
    """
    return dictionary.where(F.col("feature") == feature).select("category", "encoding").dropDuplicates(["category"])


def require_features_encoded(df: DataFrame, features: Sequence[str], id_col: str = "eventId") -> list[str]:
    """The text columns other than the id; each must be among the encoded ``features``.

    This is a check of the schema only; whether the dictionary holds rows for each feature is
    checked with its values (:func:`check_coverage`, or when the encoded rows are computed).
    """
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name != id_col]
    missing = [c for c in text_cols if c not in set(features)]
    if missing:
        raise ValueError(f"no encoding for text columns {missing}")
    return text_cols


def unseen_categories(df: DataFrame, dictionary: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, category, row_count)`` for values of ``df`` missing from the dictionary."""
    counts = (
        _long_categories(df, list(features))
        .groupBy("feature", "category")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    known = dictionary.select("feature", "category").dropDuplicates()
    return counts.join(known, ["feature", "category"], "left_anti")


def apply_frequency_encoding(
    df: DataFrame, dictionary: DataFrame, features: Sequence[str], strict: bool = True
) -> DataFrame:
    """Replace each feature's values by their encodings and move those columns last.

    With ``strict`` a value the dictionary lacks raises an error when the result is computed;
    without it the encoding is NULL.
    """
    out = df
    for feature in features:
        table = lookup_table(dictionary, feature).select(
            F.col("category").alias("_category"), F.col("encoding").alias("_encoding")
        )
        out = out.withColumn("_category", category_of(feature)).join(table, "_category", "left")
        encoded = F.col("_encoding")
        if strict:
            encoded = F.when(
                encoded.isNull(),
                F.raise_error(
                    F.concat(F.lit(f"no encoding of {feature} for value "), F.col("_category"))
                ),
            ).otherwise(encoded)
        out = out.withColumn(f"_enc_{feature}", encoded.cast("double")).drop(
            "_category", "_encoding", feature
        )
    for feature in features:
        out = out.withColumnRenamed(f"_enc_{feature}", feature)
    return out


def out_of_fold_rates(
    events: DataFrame, column: str, folds: int = 5, strength: float = 100.0, salt: str = "folds"
) -> DataFrame:
    """Per event, the fraud rate of its ``column`` value among the events of all other folds.

    ``events`` has eventId and is_fraud_flag, each event once. Its own fold, dealt by salted hash, is left out, so no
    event sees its own label. The rate starts from the overall one of the other folds, which weighs like ``strength``
    events. A missing value is a value of its own. Counts have one row a value and fold.
    """
    if folds < 2:
        raise ValueError(f"at least two folds are needed, got {folds}")
    fold = F.pmod(salted_hash("eventId", salt=salt), F.lit(folds)).cast("int")
    dealt = events.select("eventId", category_of(column).alias("category"), "is_fraud_flag", fold.alias("fold"))
    counts = dealt.groupBy("category", "fold").agg(F.count(F.lit(1)).alias("n"), F.sum("is_fraud_flag").alias("frauds")).checkpoint()

    def others(name: str, *keys: str) -> Column:
        """Total of the other folds."""
        return F.sum(name).over(Window.partitionBy(*keys)) - F.sum(name).over(Window.partitionBy(*keys, "fold"))

    by_fold = counts.groupBy("fold").agg(F.sum("n").alias("n"), F.sum("frauds").alias("frauds"))  # one row a fold
    overall = by_fold.select("fold", (others("frauds") / F.greatest(others("n"), F.lit(1))).alias("_overall"))
    known = counts.select("category", "fold", others("n", "category").alias("_n"), others("frauds", "category").alias("_frauds"))
    rate = (F.col("_frauds") + strength * F.col("_overall")) / (F.col("_n") + strength)
    rates = known.join(F.broadcast(overall), "fold").select("category", "fold", rate.alias("fraud_rate"))
    return dealt.join(rates, ["category", "fold"]).select("eventId", "category", "fold", "fraud_rate")


def check_coverage(df: DataFrame, dictionary: DataFrame, features: Sequence[str]) -> None:
    """Raise when a value of ``df`` is missing from the dictionary, naming a few of them."""
    missing = unseen_categories(df, dictionary, features).limit(5).collect()
    if missing:
        shown = ", ".join(f"{r['feature']}={r['category']!r}" for r in missing)
        raise ValueError(f"values missing from the encoding dictionary: {shown}")


def coverage_check(
    transactions: DataFrame,
    dictionary: DataFrame,
    features: Sequence[str] = ("posEntryMode", "mcc", "merchantCountry", "merchantZip"),
) -> DataFrame:
    """Categories of ``transactions`` that the dictionary lacks, with their row counts.

    A feature with no dictionary rows at all is an error.
    """
    present = {
        r["feature"]
        for r in dictionary.where(F.col("feature").isin(list(features))).select("feature").distinct().collect()
    }
    absent = [f for f in features if f not in present]
    if absent:
        raise ValueError(f"the dictionary has no rows for {absent}")
    return unseen_categories(transactions, dictionary, features)


def encode_with_quarantine(
    transactions: DataFrame,
    dictionary: DataFrame,
    features: Sequence[str] = ("posEntryMode", "mcc", "merchantCountry", "merchantZip"),
) -> tuple[DataFrame, DataFrame]:
    """Encode ``features`` of every row; rows with a value not found go to quarantine.

    Returns ``(encoded, quarantined)``: encoded rows are ``eventId`` and one encoding per
    feature; quarantined rows keep their columns and add ``failed_features``, the names of the
    features whose values were not found.
    """
    out = transactions
    for feature in features:
        table = lookup_table(dictionary, feature).select(
            F.col("category").alias("_category"), F.col("encoding").alias(f"_enc_{feature}")
        )
        out = out.withColumn("_category", category_of(feature)).join(table, "_category", "left").drop("_category")
    failed = F.filter(
        F.array(*[F.when(F.col(f"_enc_{f}").isNull(), F.lit(f)) for f in features]),
        lambda x: x.isNotNull(),
    )
    marked = out.withColumn("failed_features", failed)
    encoded = marked.where(F.size("failed_features") == 0).select(
        "eventId", *[F.col(f"_enc_{f}").alias(f) for f in features]
    )
    quarantined = marked.where(F.size("failed_features") > 0).select(
        *transactions.columns, "failed_features"
    )
    return encoded, quarantined

"""The model dataset: calendar parts, amount, cash, fraud flag and encoded categories.

One row per pair of a transaction row and one of its reports (one row when it has none). The
categorical column ``posEntryMode`` is replaced by its cumulative-frequency encoding and
moved last; a value missing from the dictionary fails the job before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frauddesk.operators.encoding import apply_frequency_encoding, check_coverage, require_features_encoded
from frauddesk.operators.labels import label_join
from frauddesk.schemas import MODEL_DATASET_COLUMNS

#: Columns the model learns from, in the dataset's order.
FEATURE_COLUMNS = [c for c in MODEL_DATASET_COLUMNS if c not in ("eventId", "is_fraud_flag")]


def _base_columns(df: DataFrame) -> list:
    t = F.col("transactionTime")
    return [
        "eventId",
        F.month(t).alias("txn_month"),
        F.dayofmonth(t).alias("txn_day_of_month"),
        (F.dayofweek(t) - 1).alias("txn_day_of_week"),
        F.hour(t).alias("txn_hour"),
        "transactionAmount",
        "availableCash",
    ]


def model_dataset(
    transactions: DataFrame,
    reports: DataFrame | None,
    dictionary: DataFrame,
    categorical: Sequence[str] = ("posEntryMode",),
    validate: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Build the model dataset from transaction rows, their reports and a fitted dictionary.

    Without ``reports`` every flag is -1 (unknown), for scoring new data. Every text column but
    the id must have dictionary rows. With ``validate`` the
    dictionary's coverage is checked first, so a missing value fails the job early; the
    encoding itself also refuses unseen values when the rows are computed. Without ``strict``
    an unseen value is encoded as NULL instead, for callers that quarantine such rows.
    """
    categorical = list(categorical)
    if validate:
        check_coverage(transactions, dictionary, categorical)
    if reports is None:
        base = transactions.select(*_base_columns(transactions), *categorical).withColumn(
            "is_fraud_flag", F.lit(-1).cast("int")
        )
    else:
        joined = label_join(transactions, reports)
        base = joined.select(
            *_base_columns(joined),
            *categorical,
            F.when(F.col("reportedTime").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("int").alias("is_fraud_flag"),
        )
    ordered = base.select(
        *[c for c in MODEL_DATASET_COLUMNS if c not in categorical], *categorical
    )
    require_features_encoded(ordered, categorical)
    return apply_frequency_encoding(ordered, dictionary, categorical, strict=strict)

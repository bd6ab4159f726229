"""Training-row weights that make the learner care about fraud value, not row counts.

With ``y`` the fraud flag and ``p`` its mean over the training rows, class weights
``|y/p + (1 - y)|`` give frauds as a class the weight of non-frauds; amount weights
``|(y/p) * a/m + (1 - y)|``, with ``m`` the largest amount of either class, make large frauds
count most. The two constants are one-row aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fraud_rate(dataset: DataFrame, label_col: str = "is_fraud_flag") -> float:
    """Mean of the label; an error when there is no fraud."""
    p = dataset.agg(F.avg(F.col(label_col).cast("double"))).first()[0]
    if p is None or p == 0:
        raise ValueError("the training rows hold no fraud, so class weights are undefined")
    return float(p)


def class_weights(dataset: DataFrame, label_col: str = "is_fraud_flag", out_col: str = "weight") -> DataFrame:
    """Add ``weight = |y/p + (1 - y)|``."""
    p = fraud_rate(dataset, label_col)
    y = F.col(label_col).cast("double")
    return dataset.withColumn(out_col, F.abs(y / F.lit(p) + (F.lit(1.0) - y)))


def amount_weights(
    dataset: DataFrame,
    label_col: str = "is_fraud_flag",
    amount_col: str = "transactionAmount",
    out_col: str = "weight",
) -> DataFrame:
    """Add ``weight = |(y/p) * a/m + (1 - y)|``, with ``m`` the largest amount of any row."""
    row = dataset.agg(
        F.avg(F.col(label_col).cast("double")).alias("p"), F.max(amount_col).alias("m")
    ).first()
    p, m = row["p"], row["m"]
    if p is None or p == 0:
        raise ValueError("the training rows hold no fraud, so amount weights are undefined")
    if m is None or m <= 0:
        raise ValueError("the largest amount must be positive for amount weights")
    y = F.col(label_col).cast("double")
    a = F.col(amount_col)
    return dataset.withColumn(
        out_col, F.abs((y / F.lit(float(p))) * a / F.lit(float(m)) + (F.lit(1.0) - y))
    )

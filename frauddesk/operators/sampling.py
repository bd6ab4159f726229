"""Repeatable sampling, splitting and random ordering of transactions by salted hash.

The "random" order of a row is the hash of its content and a salt, so the same data and salt
give the same sample or split on any partitioning, and another salt gives another one.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frauddesk.functions.calendar import calendar_parts
from frauddesk.functions.hashing import HASH_BITS, salted_hash, time_text
from frauddesk.operators.ranking import Cut, expand_copies, find_cut, key_compare, number_rows, up_to

#: Default salt of the training/validation split.
SPLIT_SALT = "42fish"
#: Default salt of the test flag.
TEST_FLAG_SALT = "76yg6acbvbj92piyh"
#: Default salt of the monthly random review order.
REVIEW_SALT = "42fish5454~"


def bernoulli_sample(transactions: DataFrame, p: float, salt: str) -> DataFrame:
    """Keep each distinct event, with all its copies, with probability ``p``.

    An event is kept when the hash of its id and the salt falls below ``p`` of the hash range.
    """
    if not 0.0 <= p <= 1.0:
        raise ValueError(f"probability must lie in [0, 1], got {p}")
    threshold = int(p * (1 << HASH_BITS))
    return transactions.where(salted_hash("eventId", salt=salt) < F.lit(threshold))


def split_hash(salt: str):
    """Order key of the split: hash of the time as text, the event id and the salt."""
    return salted_hash(time_text("transactionTime"), "eventId", salt=salt)


def label_by_cut(
    keyed: DataFrame,
    cut: Cut,
    hash_col: str,
    tie_cols: list[str],
    out_col: str,
    before_value,
    after_value,
) -> DataFrame:
    """Label rows before the cut ``before_value`` and the rest ``after_value``.

    When the cut falls inside a group of rows with equal keys, the first ``cut.inside`` of them, in the order of all
    their columns, are labelled before. Copies among them are counted first and expanded afterwards.
    """
    if cut.key is None:
        return keyed.withColumn(out_col, F.lit(after_value))
    if cut.inside == cut.copies:
        first = up_to(cut, hash_col, tie_cols)
        return keyed.withColumn(out_col, F.when(first, F.lit(before_value)).otherwise(F.lit(after_value)))
    before, equal = key_compare(cut, hash_col, tie_cols)
    label = F.when(before, F.lit(before_value)).otherwise(F.lit(after_value))
    rest = keyed.where(~equal).withColumn(out_col, label)
    groups = keyed.where(equal).groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    # one row for each way in which rows of one key differ, such as the report times of one event
    to_here = Window.partitionBy(hash_col).orderBy(*keyed.columns).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    groups = groups.withColumn("_first", F.sum("_copies").over(to_here) - F.col("_copies") + 1)
    copies = expand_copies(groups, "_first", "_copies", "_copy")
    copies = copies.withColumn(
        out_col,
        F.when(F.col("_copy") <= cut.inside, F.lit(before_value)).otherwise(F.lit(after_value)),
    ).drop("_first", "_copies", "_copy")
    return rest.unionByName(copies)


def hash_split(transactions: DataFrame, salt: str = SPLIT_SALT, fraction: float = 0.3) -> DataFrame:
    """Add ``split``: the first ``floor(n * fraction)`` rows in hash order are ``validate``.

    Rows are ordered by the hash of the time text, event id and salt, then by event id; repeat
    deliveries count as rows. ``fraction <= -0.5`` sends every row to ``train``; any other
    fraction outside (0, 1) is an error.
    """
    if fraction <= -0.5:
        return transactions.withColumn("split", F.lit("train"))
    if not 0.0 < fraction < 1.0:
        raise ValueError(f"validation fraction must lie in (0, 1) or be <= -0.5, got {fraction}")
    keyed = transactions.withColumn("_h", split_hash(salt))
    cut = find_cut(keyed, "_h", ["eventId"], lambda n: math.floor(n * fraction))
    labelled = label_by_cut(keyed, cut, "_h", ["eventId"], "split", "validate", "train")
    return labelled.drop("_h")


def split_counts(row_count: int, fraction: float) -> int:
    """Rows the split sends to validation: ``floor(n * fraction)`` in doubles."""
    if fraction <= -0.5:
        return 0
    return math.floor(row_count * fraction)


def with_test_flag(rows: DataFrame, salt: str = TEST_FLAG_SALT, ratio: float = 0.3) -> DataFrame:
    """Add ``is_test_flag``: 1 for rows whose hash-order number is strictly below ``n * ratio``.

    Rows are numbered by the hash of the event id and salt, then the event id. The product is
    exact, with the ratio written to six decimals, so ``ceil(n * ratio) - 1`` rows are flagged.
    The flag belongs to the row: the cut may fall between the rows of one event.
    """
    keyed = rows.withColumn("_h", salted_hash("eventId", salt=salt))

    def flagged(n: int) -> int:
        return max(math.ceil(Decimal(n) * Decimal(f"{ratio:.6f}")) - 1, 0)

    cut = find_cut(keyed, "_h", ["eventId"], flagged)
    labelled = label_by_cut(keyed, cut, "_h", ["eventId"], "is_test_flag", 1, 0)
    return labelled.withColumn("is_test_flag", F.col("is_test_flag").cast("int")).drop("_h")


def test_flag_split(transactions: DataFrame, salt: str = TEST_FLAG_SALT, ratio: float = 0.3) -> DataFrame:
    """Id, time and amount of every transaction row with its test flag (see :func:`with_test_flag`)."""
    return with_test_flag(transactions.select("eventId", "transactionTime", "transactionAmount"), salt, ratio)


def hash_row_order(transactions: DataFrame, salt: str = SPLIT_SALT) -> DataFrame:
    """Number every row 1..n in the split's hash order (copies get adjacent numbers)."""
    keyed = transactions.select("eventId", "transactionTime", split_hash(salt).alias("_h"))
    return number_rows(
        keyed, "_h", ["eventId"], ["eventId", "transactionTime"], "random_row_order"
    )


def monthly_hash_rank(transactions: DataFrame, salt: str = REVIEW_SALT) -> DataFrame:
    """Number the rows of each calendar month from 1 by the hash of event id and salt."""
    parts = calendar_parts("transactionTime")
    keyed = transactions.select(
        "eventId", parts[0], parts[1], salted_hash("eventId", salt=salt).alias("_h")
    )
    numbered = number_rows(
        keyed,
        "_h",
        ["eventId"],
        ["eventId"],
        "selection_order",
        partition_cols=["txn_year", "txn_month"],
        bits=12,
    )
    return numbered.select("eventId", "txn_year", "txn_month", "selection_order")


def split_outputs(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training and validation rows of a split, without the ``split`` column."""
    cols = [c for c in split.columns if c != "split"]
    train = split.where(F.col("split") == "train").select(*cols)
    validate = split.where(F.col("split") == "validate").select(*cols)
    return train, validate


__all__ = [
    "REVIEW_SALT",
    "SPLIT_SALT",
    "TEST_FLAG_SALT",
    "bernoulli_sample",
    "hash_row_order",
    "hash_split",
    "label_by_cut",
    "monthly_hash_rank",
    "split_counts",
    "split_hash",
    "split_outputs",
    "test_flag_split",
    "with_test_flag",
]

"""Sets of distinct values kept by month as small sketches, and counts over any months made from them.

A sketch holds at most a fixed number of hashed values, so years of months take a few megabytes and no question about a
period reads the transactions again. Sketches can be united and intersected: counts of distinct accounts over
several months, and of those seen in two months, come from the stored rows alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frauddesk.functions.calendar import year_month

#: Binary logarithm of the values a sketch holds: counts up to 32,768 are exact, larger ones off by about 0.6 percent.
LOG_SIZE = 15


def monthly_sets(transactions: DataFrame, columns: Sequence[str] = ("accountNumber", "merchantId")) -> DataFrame:
    """One sketch of the distinct values of each column in each month: month (its first day), column_name, members.

    Missing values are not members. Rows without a time belong to no month and are left out.
    """
    month = F.trunc("transactionTime", "month").alias("month")
    sketches = [F.theta_sketch_agg(F.col(c).cast("string"), LOG_SIZE).alias(c) for c in columns]
    by_month = transactions.where(F.col("transactionTime").isNotNull()).groupBy(month).agg(*sketches)
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("members")) for c in columns])
    return by_month.select("month", F.inline(named))


def retention(sets: DataFrame, months: int = 12) -> DataFrame:
    """Distinct values of each month, those also seen in the month before, and those of the last ``months`` months.

    Takes rows of ``monthly_sets``. A month without a stored month right before it has no returning values.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("after")
    reached = sets.select("column_name", "month", "members", later).withColumn("month", F.add_months("month", F.col("after")))
    trailing = reached.groupBy("column_name", "month").agg(
        F.theta_sketch_estimate(F.theta_union_agg("members", LOG_SIZE)).alias("trailing_count")
    )
    before = sets.select("column_name", F.add_months("month", 1).alias("month"), F.col("members").alias("earlier"))
    both = F.theta_sketch_estimate(F.theta_intersection("members", "earlier"))
    return (
        sets.join(before, ["column_name", "month"], "left")
        .join(trailing, ["column_name", "month"])
        .select(
            "column_name",
            year_month("month").alias("year_month"),
            F.theta_sketch_estimate("members").alias("distinct_count"),
            F.coalesce(both, F.lit(0)).cast("long").alias("returning_count"),
            "trailing_count",
        )
    )

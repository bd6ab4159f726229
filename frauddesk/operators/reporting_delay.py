"""How many frauds of each month will have been reported in the end.

Recent months look mild because many of their reports are still to come. How long reports take is estimated
from the known ones: an event is seen only if its delay is no longer than its age, so delays are counted
among the events old enough to show them, from the longest delay down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frauddesk.functions.calendar import month_index, year_month
from frauddesk.functions.money import cents
from frauddesk.operators.known_fraud import first_reports
from frauddesk.operators.labels import dedup_events


def reported_shares(known: DataFrame) -> DataFrame:
    """From ``age``, ``lag`` and ``frauds`` of known frauds: per ``age``, the share of frauds reported by that age.

    The tables in here have one row a day, so a single task may order them.
    """
    by_age = known.groupBy(F.col("age").alias("day")).agg(F.sum("frauds").alias("aged"))
    by_lag = known.groupBy(F.col("lag").alias("day")).agg(F.sum("frauds").alias("lagged"))
    days = by_age.join(by_lag, "day", "full").na.fill(0, ["aged", "lagged"])
    up_to = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Events whose delay is at most a day and whose age is at least that day.
    at_risk = F.sum("lagged").over(up_to) - F.sum("aged").over(up_to) + F.col("aged")
    days = days.withColumn("kept", F.when(F.col("lagged") > 0, 1 - F.col("lagged") / at_risk).otherwise(1.0))
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    share = F.aggregate(F.collect_list("kept").over(later), F.lit(1.0), lambda product, kept: product * kept)
    return days.select(F.col("day").alias("age"), share.alias("share"))


def unreported_fraud_estimate(transactions: DataFrame, reports: DataFrame, cut: str | None = None) -> DataFrame:
    """Per month, the frauds known on the day ``cut`` and how many, and of what value, they stand for.

    ``cut`` is a day such as ``2022-02-01``, by default that after the latest transaction. Estimates are NULL where
    none of the frauds of some age would be known yet. Frauds are counted by month, age and delay in days before
    anything else, so all later tables are small.
    """
    events = dedup_events(transactions.select("eventId", "transactionTime", "transactionAmount"))
    day = F.to_date("transactionTime")
    if cut is None:
        cut = transactions.agg(F.date_add(F.max(day), 1).cast("string")).first()[0]
    at = F.lit(cut).cast("date")
    reported = F.to_date("first_reported_time")
    groups = (
        events.where(day < at)
        .join(first_reports(reports), "eventId", "left")
        .groupBy(
            year_month("transactionTime").alias("year_month"),
            month_index("transactionTime").alias("_month"),
            F.when(reported < at, F.datediff(at, day) - 1).alias("age"),
            F.when(reported < at, F.greatest(F.datediff(reported, day), F.lit(0))).alias("lag"),
        )
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("first_reported_time").alias("reported"),
            F.sum(cents("transactionAmount")).alias("cents"),
        )
        .checkpoint()
    )
    known = groups.where("age IS NOT NULL")
    shares = reported_shares(known.select("age", "lag", F.col("events").alias("frauds")))
    weighed = groups.join(F.broadcast(shares), "age", "left")  # one row a day
    is_known = F.col("age").isNotNull()
    blind = F.max(F.coalesce(is_known & (F.col("share") <= 0), F.lit(False)))
    weight = F.when(is_known & (F.col("share") > 0), 1 / F.col("share")).otherwise(0.0)
    estimate = lambda amount: F.when(~blind, F.sum(weight * amount))
    return weighed.groupBy("year_month", "_month").agg(
        F.sum("events").alias("txn_count"),
        F.coalesce(F.sum(F.when(is_known, F.col("events"))), F.lit(0)).alias("known_count"),
        estimate(F.col("events")).alias("estimated_count"),
        estimate(F.col("cents") / 100).alias("estimated_sum"),
        F.sum("reported").alias("reported_count"),
    ).drop("_month")

"""Joining transactions to fraud reports: de-duplication, fraud flags and the wide table.

A transaction without a report is not fraud. Reports are positives only, may repeat, may be
filed before the transaction's own time on the same day, and may name unknown events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frauddesk.functions.calendar import calendar_parts
from frauddesk.schemas import TRANSACTION_COLUMNS


def dedup_events(transactions: DataFrame) -> DataFrame:
    """One row per distinct ``eventId``; repeat deliveries are identical copies.

    Copies are combined before the shuffle, so an event delivered very many times costs one
    row per task, not one row per copy.
    """
    return transactions.dropDuplicates(["eventId"])


def reported_events(reports: DataFrame) -> DataFrame:
    """Distinct ids of events that have at least one fraud report."""
    return reports.select("eventId").dropDuplicates(["eventId"])


def with_fraud_flag(df: DataFrame, reports: DataFrame, flag_col: str = "is_fraud_flag") -> DataFrame:
    """Add ``flag_col``: 1 when the row's ``eventId`` has a report, else 0.

    The reports are reduced to distinct ids first, so the join never multiplies rows.
    """
    flagged = reported_events(reports).withColumn("_reported", F.lit(1))
    joined = df.join(flagged, "eventId", "left")
    return joined.withColumn(flag_col, F.coalesce(F.col("_reported"), F.lit(0)).cast("int")).drop("_reported")


def label_join(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Left join of transaction rows to report rows on ``eventId``.

    A row with two reports appears twice; a row with none appears once with ``reportedTime``
    NULL. Reports are few beside transactions, so each task looks them up in a hash table of its share of
    the reports: the transactions need no sort, and no task or driver holds all reports.
    """
    return transactions.join(reports.select("eventId", "reportedTime").hint("shuffle_hash"), "eventId", "left")


def extended_transactions(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """The wide table the profiles read: id, time, seven calendar parts, the other eight
    transaction columns and ``reportedTime``."""
    joined = label_join(transactions, reports)
    others = [c for c in TRANSACTION_COLUMNS if c not in ("eventId", "transactionTime")]
    return joined.select(
        "eventId",
        "transactionTime",
        *calendar_parts("transactionTime"),
        *others,
        "reportedTime",
    )


def class_filter(extended: DataFrame, side: str = "fraud") -> DataFrame:
    """Keep the reported rows (``fraud``) or the unreported rows (``normal``)."""
    if side == "fraud":
        return extended.where(F.col("reportedTime").isNotNull())
    if side == "normal":
        return extended.where(F.col("reportedTime").isNull())
    raise ValueError(f"side must be 'fraud' or 'normal', got {side!r}")


def orphan_reports(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Report rows whose ``eventId`` matches no transaction, unchanged."""
    known = transactions.select("eventId").dropDuplicates(["eventId"])
    return reports.join(known, "eventId", "left_anti").select("reportedTime", "eventId")


def repeated_reports(reports: DataFrame) -> DataFrame:
    """Events with two or more report rows: row count, distinct days, first and last report."""
    per_event = reports.groupBy("eventId").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.countDistinct("reportedTime").alias("report_days"),
        F.min("reportedTime").alias("first_reported_time"),
        F.max("reportedTime").alias("last_reported_time"),
    )
    return per_event.where(F.col("report_rows") >= 2)


def event_report_summary(reports: DataFrame) -> DataFrame:
    """Per reported event: earliest report time and the number of distinct report times."""
    return reports.groupBy("eventId").agg(
        F.min("reportedTime").alias("first_reported_time"),
        F.countDistinct("reportedTime").alias("report_days"),
    )

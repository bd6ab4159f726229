"""Small tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from frauddesk.schemas import REPORT_SCHEMA, SCORE_SCHEMA, TRANSACTION_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def transactions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Transactions from partial rows; missing columns get plain defaults."""
    defaults = {
        "transactionTime": ts("2021-01-05 10:00:00"),
        "accountNumber": "30000001",
        "merchantId": "m1",
        "mcc": "5411",
        "merchantCountry": "826",
        "merchantZip": "AB1",
        "posEntryMode": "05",
        "transactionAmount": 10.0,
        "availableCash": 500.0,
    }
    full = [tuple({**defaults, **r}[f.name] for f in TRANSACTION_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


def reports(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """Fraud reports from (eventId, reportedTime text) pairs."""
    return spark.createDataFrame([(ts(t), e) for e, t in rows], REPORT_SCHEMA)


def scores(spark: SparkSession, rows: list[tuple[str, str, float]]) -> DataFrame:
    return spark.createDataFrame(rows, SCORE_SCHEMA)

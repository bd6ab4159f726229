"""Counts from stored monthly sets against plain sets of the same rows."""

from __future__ import annotations

import datetime as dt
import random

from frauddesk.operators.distinct_sets import monthly_sets, retention


def test_counts_from_stored_sets_equal_plain_sets(spark, scratch):
    rng = random.Random(3)
    months = [(2020, 11), (2020, 12), (2021, 1), (2021, 2), (2021, 5)]  # March and April are missing
    rows = [(dt.datetime(*rng.choice(months), rng.randrange(1, 28), 12), rng.choice([None, *map(str, range(300))]), "shop") for _ in range(900)]
    rows += [(None, "1000", "shop"), (dt.datetime(2021, 7, 1), None, None)]
    monthly_sets(spark.createDataFrame(rows, "transactionTime timestamp, accountNumber string, merchantId string")).write.parquet(f"{scratch}/sets")
    found = {(r[0], r[1]): tuple(r[2:]) for r in retention(spark.read.parquet(f"{scratch}/sets"), months=3).collect()}
    seen = {}
    for time, account, _ in rows:
        if time:
            seen.setdefault(time.year * 12 + time.month - 1, set()).update({account} - {None})
    expected = {}
    for month, members in seen.items():
        trailing = set().union(*(seen.get(month - k, set()) for k in range(3)))
        expected["accountNumber", f"{month // 12}_{month % 12 + 1}"] = (len(members), len(members & seen.get(month - 1, set())), len(trailing))
    assert {k: v for k, v in found.items() if k[0] == "accountNumber"} == expected
    assert found["merchantId", "2021_7"] == (0, 0, 1) and found["merchantId", "2021_5"] == (1, 0, 1)


def test_no_transactions_give_no_months(spark):
    empty = spark.createDataFrame([], "transactionTime timestamp, accountNumber string, merchantId string")
    assert retention(monthly_sets(empty)).count() == 0

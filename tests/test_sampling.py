"""Splits, samples and hash orders: exact counts, independence from partitioning, and
agreement with a brute-force sort in plain Python."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from frauddesk.operators import ranking, sampling
from frauddesk.operators.ranking import find_cut, number_rows
from tests.helpers import transactions, ts


def _h(text: str) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


def _ten(spark):
    return transactions(
        spark, [{"eventId": f"100000000{i}A1", "transactionTime": ts(f"2021-01-{i + 1:02d} 10:00:00")} for i in range(10)]
    )


@pytest.mark.parametrize("fraction, validation", [(0.3, 3), (0.05, 0), (-1.0, 0), (-0.5, 0)])
def test_split_counts(spark, fraction, validation):
    split = sampling.hash_split(_ten(spark), fraction=fraction)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts.get("validate", 0) == validation
    assert counts.get("train", 0) == 10 - validation


@pytest.mark.parametrize("fraction", [0.0, 1.0, 1.5, -0.2])
def test_split_rejects_fractions(spark, fraction):
    with pytest.raises(ValueError):
        sampling.hash_split(_ten(spark), fraction=fraction)


def test_split_takes_lowest_hashes(spark):
    df = _ten(spark)
    split = {r["eventId"]: r["split"] for r in sampling.hash_split(df, salt="s1", fraction=0.3).collect()}
    keys = sorted((_h(f"2021-01-{i + 1:02d} 10:00:00100000000{i}A1s1"), f"100000000{i}A1") for i in range(10))
    assert {k[1] for k in keys[:3]} == {e for e, s in split.items() if s == "validate"}


def test_split_with_copies_straddling_the_cut(spark):
    rows = [{"eventId": f"e{i:03d}", "transactionAmount": float(i)} for i in range(40)]
    hot = {"eventId": "hot", "transactionAmount": 1.0}
    df = transactions(spark, rows + [hot] * 25)
    n = 65
    for fraction in (0.1, 0.3, 0.5, 0.7, 0.9):
        split = sampling.hash_split(df, salt="straddle", fraction=fraction)
        got = split.groupBy("split").count().collect()
        counts = {r["split"]: r["count"] for r in got}
        assert counts.get("validate", 0) == math.floor(n * fraction)
        assert sum(counts.values()) == n
        assert split.where(F.col("eventId") == "hot").count() == 25


def test_split_ignores_partitioning(spark):
    df = _ten(spark).unionByName(_ten(spark).withColumn("eventId", F.concat("eventId", F.lit("x"))))
    one = sorted((r["eventId"], r["split"]) for r in sampling.hash_split(df.coalesce(1)).collect())
    many = sorted((r["eventId"], r["split"]) for r in sampling.hash_split(df.repartition(7)).collect())
    assert one == many


def test_find_cut_refines_like_a_full_sort(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("eventId"))
    keyed = df.withColumn("_h", sampling.salted_hash("eventId", salt="cut"))
    ordered = sorted((_h(f"{i}cut"), str(i)) for i in range(5000))
    for take in (1, 17, 2500, 4999, 5000):
        cut = find_cut(keyed, "_h", ["eventId"], take, bits=4, collect_below=50)
        assert cut.key == ordered[take - 1]
        assert cut.inside == 1


def test_test_flag_counts(spark):
    flags = sampling.test_flag_split(_ten(spark), ratio=0.3)
    assert flags.where(F.col("is_test_flag") == 1).count() == 2
    assert flags.columns == ["eventId", "transactionTime", "transactionAmount", "is_test_flag"]


def test_hash_row_order_matches_brute_force(spark):
    rows = [{"eventId": f"e{i}", "transactionTime": ts(f"2021-02-{(i % 27) + 1:02d} 01:02:03")} for i in range(300)]
    rows += [rows[5]] * 4
    df = transactions(spark, rows)
    out = sampling.hash_row_order(df, salt="abc").collect()
    assert sorted(r["random_row_order"] for r in out) == list(range(1, len(rows) + 1))
    expected = sorted(
        (_h(f"{r['transactionTime'].isoformat(sep=' ')}{r['eventId']}abc"), r["eventId"]) for r in rows
    )
    got = sorted(out, key=lambda r: r["random_row_order"])
    assert [r["eventId"] for r in got] == [e for _, e in expected]


def test_monthly_rank_numbers_each_month(spark):
    rows = [{"eventId": f"e{i}", "transactionTime": ts(f"2021-0{(i % 3) + 1}-11 08:00:00")} for i in range(90)]
    df = transactions(spark, rows + rows[:2])
    out = sampling.monthly_hash_rank(df, salt="m").collect()
    by_month = {}
    for r in out:
        by_month.setdefault(r["txn_month"], []).append(r["selection_order"])
    assert sorted(len(v) for v in by_month.values()) == [30, 31, 31]
    for orders in by_month.values():
        assert sorted(orders) == list(range(1, len(orders) + 1))


def test_hot_copies_are_spread(spark, monkeypatch):
    from frauddesk.operators import ranking

    monkeypatch.setattr(ranking, "SPREAD_ABOVE", 8)
    df = spark.createDataFrame([("hot", 7)] * 50 + [("cold", 3)], "eventId string, _h long")
    out = number_rows(df, "_h", ["eventId"], ["eventId"], "n").collect()
    assert sorted(r["n"] for r in out) == list(range(1, 52))
    assert [r["eventId"] for r in sorted(out, key=lambda r: r["n"])][0] == "cold"


def test_hot_rows_with_a_null_tie_are_numbered_once(spark, monkeypatch):
    from frauddesk.operators import ranking

    monkeypatch.setattr(ranking, "SPREAD_ABOVE", 8)
    rows = [("hot", None, 5)] * 50 + [(f"e{i}", None if i % 3 else i, i % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "eventId string, reported long, _h long")
    out = number_rows(df, "_h", ["eventId", "reported"], ["eventId", "reported"], "n").collect()
    order = sorted(rows, key=lambda r: (r[2], r[0], r[1] is not None, r[1] or 0))
    assert [(r["eventId"], r["reported"], r["n"]) for r in sorted(out, key=lambda r: r["n"])] == [
        (e, t, i) for i, (e, t, _) in enumerate(order, 1)
    ]


def test_bernoulli_sample_bounds_and_repeatability(spark):
    rows = [{"eventId": f"e{i}"} for i in range(4000)] + [{"eventId": "e7"}] * 3
    df = transactions(spark, rows)
    assert sampling.bernoulli_sample(df, 0.0, "s").count() == 0
    assert sampling.bernoulli_sample(df, 1.0, "s").count() == df.count()
    kept = sampling.bernoulli_sample(df, 0.1, "s")
    ids = [r["eventId"] for r in kept.collect()]
    distinct = set(ids)
    assert abs(len(distinct) - 400) <= 5 * math.sqrt(4000 * 0.1 * 0.9) + 1
    if "e7" in distinct:
        assert ids.count("e7") == 4
    again = {r["eventId"] for r in sampling.bernoulli_sample(df.repartition(5), 0.1, "s").collect()}
    assert again == distinct
    other = {r["eventId"] for r in sampling.bernoulli_sample(df, 0.1, "t").collect()}
    assert other != distinct


def test_flag_may_fall_between_the_rows_of_one_event(spark):
    days = [None, "2021-02-01", "2021-02-02"]
    rows = [("only", day) for day in days for _ in range(4)]
    df = spark.createDataFrame(rows, "eventId string, reportedTime string")
    flagged = sampling.with_test_flag(df, ratio=0.5).collect()
    assert sorted((r["reportedTime"] or "", r["is_test_flag"]) for r in flagged) == sorted(
        [("", 1)] * 4 + [("2021-02-01", 1)] + [("2021-02-01", 0)] * 3 + [("2021-02-02", 0)] * 4
    )


def test_hot_copies_are_numbered_like_the_others(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SPREAD_ABOVE", 3)
    df = spark.createDataFrame([("a", 1)] * 10 + [("b", 2), ("c", 3), ("c", 3)], "eventId string, _h long")
    numbered = ranking.number_rows(df, "_h", ["eventId"], ["eventId"], "n").collect()
    assert sorted((r["n"], r["eventId"]) for r in numbered) == [(n, "a" if n <= 10 else "b" if n == 11 else "c") for n in range(1, 14)]


def test_split_ends_at_an_event_without_id(spark):
    rows = transactions(spark, [{"eventId": None}] * 3 + [{"eventId": "b"}, {"eventId": "c"}])
    for fraction in (0.2, 0.4, 0.6, 0.8):
        sides = [r["split"] for r in sampling.hash_split(rows, fraction=fraction).collect()]
        assert len(sides) == 5 and sides.count("validate") == math.floor(5 * fraction)

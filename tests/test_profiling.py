"""Profiles on hand-worked rows, and the error bounds of the approximate ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frauddesk.functions.calendar import year_month
from frauddesk.operators import labels, profiling
from frauddesk.sources.tables import read_reports, read_transactions
from tests.conftest import data_root
from tests.helpers import reports, transactions, ts


@pytest.fixture(scope="module")
def extended(spark):
    """Entry modes: 05 has events a, b and a copy of a; 07 has c; one row has none. a and c are reported."""
    txns = transactions(
        spark,
        [
            {"eventId": "a", "posEntryMode": "05"},
            {"eventId": "a", "posEntryMode": "05"},
            {"eventId": "b", "posEntryMode": "05", "merchantZip": None},
            {"eventId": "c", "posEntryMode": "07", "merchantZip": "0", "transactionTime": ts("2021-01-05 23:30:00")},
            {"eventId": "d", "posEntryMode": None, "merchantZip": ""},
        ],
    )
    return labels.extended_transactions(txns, reports(spark, [("a", "2021-02-01 00:00:00"), ("c", "2021-01-05 00:00:00")]))


def _by_first(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def test_only_null_is_missing(extended):
    found = _by_first(profiling.missingness_profile(extended.select("eventId", "merchantZip", "posEntryMode")))
    assert found == {"eventId": (5, 0, 0.0), "merchantZip": (5, 1, 20.0), "posEntryMode": (5, 1, 20.0)}


def test_categories_count_rows_and_events(extended):
    profile = profiling.cardinality_profile(extended)
    assert _by_first(profile) == {"05": (3, 2), "07": (1, 1), None: (1, 1)}
    sizes = _by_first(profiling.category_size_histogram(profile).select("bin", "category_count"))
    assert len(sizes) == 20 and sizes[0] == (2,) and sizes[19] == (1,) and sum(n for n, in sizes.values()) == 3


def test_category_risk_has_credible_bands(extended):
    risk = profiling.category_risk_profile(extended)
    assert _by_first(risk) == {"05": (2, 1, 1), "07": (1, 0, 1), None: (1, 1, 0)}
    bands = {(r["category"], r["class"]): r for r in profiling.beta_credible_bands(risk).collect()}
    assert len(bands) == 6
    row = bands["07", "target"]  # Beta(2, 2), whose distribution function is 3x^2 - 2x^3
    assert (row["k"], row["n"]) == (1, 2)
    for x, share in ((row["low"], 0.05), (row["high"], 0.95)):
        assert 3 * x**2 - 2 * x**3 == pytest.approx(share, abs=1e-6)


def test_report_lags_and_those_before_their_transaction(extended):
    lags = profiling.report_lag(extended)
    days = {r["eventId"]: (r["difference_months"], r["difference_days"], r["difference_hours"]) for r in lags.collect()}
    assert days == {"a": (1, 27, 638), "c": (0, 0, -23)}
    assert tuple(profiling.invalid_lag_count(lags).first()) == (3, 1)


def test_ties_of_the_busiest_categories_go_to_the_smaller_value(extended):
    top = profiling.top_categories(extended, "posEntryMode", 2).collect()
    assert [tuple(r) for r in top] == [(1, "05", 3), (2, "07", 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_stay_within_their_bound(spark, folder):
    txns = read_transactions(spark, os.path.join(data_root(), folder))
    exact = txns.groupBy(year_month("transactionTime").alias("year_month")).agg(
        F.count(F.lit(1)), *[F.count_distinct(c) for c in ("eventId", "accountNumber", "merchantId")]
    )
    exact, found = _by_first(exact), _by_first(profiling.approx_cardinality_profile(txns))
    assert exact.keys() == found.keys()
    for month, (rows, *counts) in exact.items():
        assert found[month][0] == rows
        for count, approximate in zip(counts, found[month][1:]):
            assert abs(approximate - count) <= (1 if count < 20 else 0.05 * count)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_stay_within_their_rank_error(spark, folder):
    folder = os.path.join(data_root(), folder)
    txns, reps = read_transactions(spark, folder), read_reports(spark, folder)
    amounts: dict[int, list[float]] = {}
    for row in labels.with_fraud_flag(labels.dedup_events(txns), reps).where("transactionAmount IS NOT NULL").collect():
        amounts.setdefault(row["is_fraud_flag"], []).append(row["transactionAmount"])
    found = profiling.amount_quantiles(txns, reps).collect()
    assert len(found) == 7 * len(amounts)
    for flag, q, amount in found:
        values = amounts[flag]
        first, last = sum(v < amount for v in values) + 1, sum(v <= amount for v in values)
        allowed = 0.001 * len(values) + 1
        assert amount in values and first - allowed <= q * len(values) <= last + allowed

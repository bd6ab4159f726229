"""Random monthly review, histograms and label coverage on small hand-worked rows."""

from __future__ import annotations

import hashlib

import pytest

from frauddesk.operators import evaluation, profiling
from frauddesk.operators.labels import extended_transactions
from tests.helpers import reports, transactions, ts

#: Event, day, hour, amount and the day of its report.
EVENTS = [
    ("a", "2021-01-03", 0, 10.0, None),
    ("b", "2021-01-09", 3, 30.0, "2021-01-20"),
    ("c", "2021-01-30", 3, 60.0, "2021-02-20"),
    ("d", "2021-03-01", 1, 40.0, "2021-03-05"),
    ("e", "2021-03-02", 3, 60.0, None),
]


@pytest.fixture(scope="module")
def extended(spark):
    rows = [{"eventId": e, "transactionTime": ts(f"{day} {hour:02d}:15:00"), "transactionAmount": amount} for e, day, hour, amount, _ in EVENTS]
    return extended_transactions(transactions(spark, rows), reports(spark, [(e, known) for e, *_, known in EVENTS if known]))


def salt_that_reviews(*first):
    """A salt under which these events come first in their months."""
    order = lambda salt: sorted((e[0] for e in EVENTS), key=lambda e: hashlib.md5(f"{e}{salt}".encode()).hexdigest()[:15])
    months = {e[0]: e[1][:7] for e in EVENTS}
    for n in range(1000):
        found = {}
        for event in order(f"s{n}"):
            found.setdefault(months[event], event)
        if set(found.values()) == set(first):
            return f"s{n}"
    raise AssertionError("no such salt")


def test_one_review_a_month(spark, extended):
    outcomes = evaluation.review_outcomes(extended, salt_that_reviews("b", "e"), capacity=1)
    assert {r["eventId"]: r["txn_classification"] for r in outcomes.collect()} == {"a": "TN", "b": "TP", "c": "FN", "d": "FN", "e": "FP"}
    ledger = evaluation.monthly_confusion_ledger(outcomes)
    assert sorted(map(tuple, ledger.collect())) == [(2021, 1, 3, 100.0, 90.0, 60.0, 2, 1, 0, 0), (2021, 3, 2, 100.0, 40.0, 40.0, 1, 0, 1, 2)]
    assert sorted(map(tuple, evaluation.monthly_loss_fraction(ledger).collect())) == [(0, 2021, 1, 90.0, 60.0), (2, 2021, 3, 40.0, 40.0)]
    summary = evaluation.review_capacity_summary(ledger, capacity=5, share=0.5).first()  # 2.5 rounds to 2
    assert tuple(summary) == pytest.approx((2, 2.5, 0.8, 130.0, 100.0, -100 * 30 / 130, 0.5))


def test_hours_without_rows_are_zero(extended):
    found = profiling.periodicity_histogram(extended, "txn_hour").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0), (1, 0, 1), (2, 0, 0), (3, 1, 2)]


def test_amounts_fall_into_equal_bins(extended):
    found = sorted(map(tuple, profiling.continuous_histogram(extended, "transactionAmount", bins=5, pad=0.0).collect()))
    assert [(b, n, t) for b, _, n, t in found] == [(0, 1, 0), (1, 0, 0), (2, 0, 1), (3, 0, 1), (4, 1, 1)]
    assert [m for _, m, *_ in found] == pytest.approx([15, 25, 35, 45, 55])


def test_counts_and_label_coverage(spark):
    txns = transactions(spark, [{"eventId": f"e{i}"} for i in range(10)])
    filed = reports(spark, [("e1", "2021-02-01"), ("e1", "2021-02-02"), ("e7", "2021-02-01"), ("gone", "2021-02-01")])
    assert tuple(profiling.dataset_counts(txns, filed).first()) == (10, 3, 0.3, 2, 2)
    assert tuple(profiling.label_coverage(txns, filed, 1.0, "s").first()) == (10, 2, 20.0)

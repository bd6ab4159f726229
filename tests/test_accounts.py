"""Account operators, carried thresholds and drift on small hand-worked rows."""

from __future__ import annotations

import pytest

from frauddesk.operators import evaluation, profiling
from frauddesk.operators.drift import feature_drift_report
from frauddesk.operators.labels import extended_transactions
from tests.helpers import reports, scores, transactions, ts


def test_a_carried_threshold_reviews_early_events_first(spark):
    jan, mar = "2021-01-05 10:00:00", "2021-03-0{} 10:00:00"
    txns = transactions(
        spark,
        [{"eventId": f"j{i}", "transactionTime": ts(jan)} for i in range(3)]
        + [{"eventId": f"m{i}", "transactionTime": ts(mar.format(i)), "transactionAmount": float(i)} for i in range(1, 6)],
    )
    given = {"j0": 0.9, "j1": 0.5, "j2": 0.1, "m1": 0.4, "m2": 0.5, "m3": 0.6, "m4": 0.95, "m5": 0.99}
    rows = evaluation.scored_rows(
        txns,
        reports(spark, [("m2", "2021-04-01 00:00:00"), ("m5", "2021-04-01 00:00:00")]),
        scores(spark, [(e, "trees_v2", s) for e, s in given.items()]),
    )
    found = evaluation.carried_threshold_review(rows, capacity=2).collect()
    assert [tuple(r) for r in found] == [("2021_3", 0.5, 2, 2, 7.0, 2.0, 5.0)]
    few = evaluation.carried_threshold_review(rows, capacity=2000).collect()  # more than a month holds
    assert [tuple(r) for r in few] == [("2021_3", 0.1, 5, 2, 7.0, 7.0, 7.0)]


def test_drift_measures_moved_shares_and_steps(spark):
    row = lambda e, month, mode, zip_code, amount: {
        "eventId": e, "transactionTime": ts(f"2021-0{month}-05 10:00:00"), "posEntryMode": mode, "merchantZip": zip_code, "transactionAmount": amount,
    }
    txns = transactions(
        spark,
        [
            row("1", 1, "05", None, 1.0), row("2", 1, "05", "A", 2.0), row("3", 1, "5", "a", 3.0), row("4", 1, "07", None, 400.0),
            row("5", 3, "05", None, 2.5), row("6", 3, "79", None, 2.5),
        ],
    )
    found = {(r["feature"], r["year_month"]): tuple(r)[2:] for r in feature_drift_report(txns, baseline_months=1).collect()}
    assert len(found) == 12
    assert found["posEntryMode", "2021_3"] == (2, 0.5, 0.5)
    assert found["merchantZip", "2021_3"] == (2, 0.5, 0.0)
    assert found["transactionAmount", "2021_3"] == (2, 0.5, None)
    assert all(v[1] == 0 and not v[2] for (_, month), v in found.items() if month == "2021_1")


def test_category_bands_keep_categories_without_fraud(spark):
    txns = transactions(spark, [{"eventId": str(i), "posEntryMode": "05" if i < 9 else "5"} for i in range(10)])
    filed = reports(spark, [(str(i), "2021-02-01 00:00:00") for i in range(9)])
    profile = profiling.category_risk_profile(extended_transactions(txns, filed))
    bands = {(r["category"], r["class"]): r for r in profiling.beta_credible_bands(profile).collect()}
    assert len(bands) == 4
    empty = bands["5", "target"]
    assert (empty["k"], empty["n"]) == (0, 9)
    assert (empty["low"], empty["high"]) == pytest.approx((0.005116, 0.258866), abs=1e-6)


def test_one_threshold_keeps_to_the_budget(spark):
    times = {"a": "2021-01-05", "b": "2021-01-06", "c": "2021-02-05", "d": "2021-02-06", "e": "2021-02-07"}
    txns = transactions(spark, [{"eventId": e, "transactionTime": ts(t)} for e, t in times.items()])
    given = scores(spark, [("a", "m", 0.1), ("b", "m", 0.2), ("c", "m", 0.9), ("d", "m", 0.8), ("e", "m", 0.8)])
    filed = reports(spark, [("b", "2021-03-01"), ("c", "2021-03-01"), ("d", "2021-03-01")])
    rows = evaluation.scored_rows(txns, filed, given, "m")
    value = lambda budget: {r["year_month"]: (r["threshold"], r["reviewed_count"], r["prevented_sum"], r["equal_share_prevented_sum"]) for r in evaluation.budgeted_review(rows, budget).collect()}
    assert value(3) == {"2021_1": (0.8, 0, 0.0, 10.0), "2021_2": (0.8, 3, 20.0, 10.0)}
    assert value(2) == {"2021_1": (0.9, 0, 0.0, 10.0), "2021_2": (0.9, 1, 10.0, 10.0)}  # equal scores stay together
    assert value(0) == {"2021_1": (None, 0, 0.0, 0.0), "2021_2": (None, 0, 0.0, 0.0)}

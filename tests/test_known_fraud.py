"""What was known when, reporting delays, spread risk and expected losses on small hand-worked rows."""

from __future__ import annotations

import numpy as np
import pytest

from frauddesk.operators import decisions, evaluation, exposure, reporting_delay
from tests.helpers import reports, scores, transactions, ts


def test_known_frauds_stand_for_those_still_to_be_reported(spark):
    known = spark.createDataFrame([(0, 0, 1), (5, 1, 1), (3, 0, 1)], "age int, lag int, frauds long")
    share = {r["age"]: r["share"] for r in reporting_delay.reported_shares(known).collect()}
    assert [1 / share[age] for age in (0, 5, 3)] == [2, 1, 1]
    rows = [{"eventId": e, "transactionTime": ts(f"2021-01-{d:02d} 09:00:00")} for e, d in (("a", 5), ("b", 10), ("c", 7), ("d", 8))]
    filed = reports(spark, [("a", "2021-01-06"), ("b", "2021-01-10"), ("c", "2021-01-07"), ("d", "2021-01-11")])
    found = reporting_delay.unreported_fraud_estimate(transactions(spark, rows), filed).collect()
    assert [tuple(r) for r in found] == [("2021_1", 4, 3, 4.0, 40.0, 4)]


def test_no_estimate_where_no_report_could_have_come_yet(spark):
    rows = [{"eventId": e, "transactionTime": ts(t)} for e, t in (("a", "2021-01-01 09:00:00"), ("b", "2021-01-09 09:00:00"), ("c", "2021-02-01 09:00:00"))]
    found = reporting_delay.unreported_fraud_estimate(transactions(spark, rows[:2]), reports(spark, []))
    assert [tuple(r) for r in found.collect()] == [("2021_1", 2, 0, 0.0, 0.0, 0)]
    one = reporting_delay.unreported_fraud_estimate(transactions(spark, rows), reports(spark, [("a", "2021-01-03")]), cut="2021-01-10")
    assert [tuple(r) for r in one.collect()] == [("2021_1", 2, 1, 1.0, 10.0, 1)]


def test_risk_solves_the_walk_and_stays_within_reach(spark):
    visits = [("a", "m"), ("b", "m"), ("b", "n"), ("c", "n"), ("c", "own"), ("d", "far"), ("e", "far"), ("a", "m")]
    txns = transactions(spark, [{"eventId": str(i), "accountNumber": a, "merchantId": m} for i, (a, m) in enumerate(visits)])
    found = {r["accountNumber"]: r for r in exposure.account_risk_propagation(txns, reports(spark, [("0", "2021-02-01")])).collect()}
    names, shops = "abcde", ["m", "n", "own", "far"]
    links = np.array([[(a, m) in visits for m in shops] for a in names], float)
    walk = (links / links.sum(0)) @ (links / links.sum(1, keepdims=True)).T
    solve = lambda start: np.linalg.solve(np.eye(5) - 0.85 * walk, 0.15 * np.array(start, float))
    risk, anywhere = solve([1, 0, 0, 0, 0]), solve([0.2] * 5)
    assert [found[a]["risk"] for a in names] == pytest.approx(risk.tolist(), abs=1e-9)
    assert [found[a]["lift"] for a in names] == pytest.approx((risk / anywhere).tolist(), abs=1e-8)
    assert found["d"]["risk"] == found["e"]["risk"] == 0 and (found["a"]["is_victim"], found["b"]["merchant_count"]) == (1, 2)
    quiet = exposure.account_risk_propagation(txns, reports(spark, [])).collect()
    assert len(quiet) == 5 and all((r["risk"], r["lift"], r["is_victim"]) == (0, 0, 0) for r in quiet)


def test_risk_of_well_mixed_accounts_needs_few_rounds(spark, monkeypatch):
    visits = [(a, m) for a in range(12) for m in range(8) if (a * 5 + m * 3) % 4]
    txns = transactions(spark, [{"eventId": str(i), "accountNumber": str(a), "merchantId": str(m)} for i, (a, m) in enumerate(visits)])
    saved, checkpoint = [], type(txns).checkpoint
    monkeypatch.setattr(type(txns), "checkpoint", lambda df, *a: saved.append(1) or checkpoint(df, *a))
    found = exposure.account_risk_propagation(txns, reports(spark, [("0", "2021-02-01")])).collect()
    assert sum(r["risk"] for r in found) == pytest.approx(1, abs=1e-9)
    assert len(saved) < 15


def _scored(spark, rows, filed):
    """Rows of (event, time, amount, account, {model: score})."""
    txns = transactions(spark, [{"eventId": e, "transactionTime": ts(t), "transactionAmount": a, "accountNumber": n} for e, t, a, n, _ in rows])
    given = scores(spark, [(e, m, s) for e, *_, own in rows for m, s in own.items()])
    return evaluation.scored_rows(txns, filed, given, None).join(txns.select("eventId", "accountNumber"), "eventId")


def test_expected_loss_prefers_the_larger_amount(spark):
    january = [(f"j{i}", "2021-01-05 09:00:00", 10.0, "x", {"m": s}) for i, s in enumerate((0.2, 0.2, 0.8, 0.8))]
    february = [("small", "2021-02-05 09:00:00", 20.0, "x", {"m": 0.8}), ("large", "2021-02-05 09:00:00", 90.0, "x", {"m": 0.5})]
    filed = reports(spark, [("j2", "2021-01-09"), ("j3", "2021-02-09"), ("large", "2021-03-01")])  # j3 is reported too late to learn from
    found = decisions.expected_loss_review(_scored(spark, january + february, filed), filed, capacity=1).collect()
    # chances 0 and 1/2 at scores 0.2 and 0.8, so 1/4 at 0.5
    assert [tuple(r) for r in found] == [("2021_2", 90.0, 90.0, 22.5, 0.0)]
    assert decisions.expected_loss_review(_scored(spark, january, filed), filed).count() == 0


def test_paired_comparison_ranks_common_events_only(spark):
    rows = [(f"e{i}", "2021-01-05 09:00:00", 10.0 * (i + 1), f"a{i}", {"p": i / 10, "q": 1 - i / 10}) for i in range(6)]
    rows += [("solo", "2021-01-05 09:00:00", 999.0, "z", {"p": 1.0})]
    filed = reports(spark, [("e0", "2021-01-09"), ("e5", "2021-01-09"), ("solo", "2021-01-09")])
    row = decisions.paired_model_comparison(_scored(spark, rows, filed), capacity=1).first()
    assert tuple(row)[:7] == ("p", "q", 6, 70.0, 60.0, 10.0, -50.0)
    assert row["difference_low"] <= -50 <= row["difference_high"]
    assert decisions.paired_model_comparison(_scored(spark, rows[-1:], filed)).count() == 0


def test_redraws_go_as_deep_as_they_need(spark):
    # One busy account holds the top of the month; redraws without it must look further down.
    rows = [(f"t{i:04d}", "2021-01-05 09:00:00", 1.0, "busy", {"p": 1.0, "q": 1.0}) for i in range(300)]
    rows += [(f"u{i:04d}", "2021-01-05 09:00:00", 5.0, f"a{i}", {"p": 0.5, "q": 0.5 - i / 1000}) for i in range(300)]
    filed = reports(spark, [(e, "2021-01-09") for e, *_ in rows])
    row = decisions.paired_model_comparison(_scored(spark, rows, filed), capacity=10).first()
    assert (row["prevented_a"], row["difference_low"], row["difference_high"]) == (10.0, 0.0, 0.0)


def test_accounts_are_redrawn_once_on_average():
    counts = decisions.redraw_counts(np.arange(2000), 500, 7)
    assert counts.mean() == pytest.approx(1, abs=0.01) and counts.var() == pytest.approx(1, abs=0.02)
    assert (counts[5:9] == decisions.redraw_counts(np.arange(5, 9), 500, 7)).all()

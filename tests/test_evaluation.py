"""Review queues, monthly ledgers, random-review baselines and summaries on hand-worked rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from frauddesk.operators import evaluation
from frauddesk.operators.weights import amount_weights, class_weights
from tests.helpers import reports, scores, transactions, ts

# (eventId, score, flag, amount, month)
WORKED = [
    ("e1", 0.9, 1, 100.0, 1), ("e2", 0.8, 0, 40.0, 1), ("e3", 0.7, 1, 50.0, 1), ("e4", 0.2, 0, 10.0, 1),
    ("e5", 0.1, 1, 200.0, 1),
    ("e6", 0.95, 1, 300.0, 2), ("e7", 0.5, 0, 20.0, 2), ("e8", 0.5, 1, 60.0, 2), ("e9", 0.1, 0, 20.0, 2),
]


def _rows(spark, data=WORKED):
    df = spark.createDataFrame(
        [(e, s, f, a, ts(f"2017-0{m}-15 12:00:00")) for e, s, f, a, m in data],
        "eventId string, score double, is_fraud_flag int, transactionAmount double, transactionTime timestamp_ntz",
    )
    return evaluation.with_month_columns(df)


def test_worked_ledger(spark):
    ledger = {r["year_month"]: r for r in evaluation.monthly_fraud_loss(_rows(spark), 2).collect()}
    assert ledger["2017_1"]["full_fraud_sum"] == 350 and ledger["2017_1"]["fraud_loss_sum"] == 250
    assert ledger["2017_1"]["random_investigations_fraud_loss_sum"] == pytest.approx(210)
    assert ledger["2017_2"]["full_fraud_sum"] == 360 and ledger["2017_2"]["fraud_loss_sum"] == 60
    assert ledger["2017_2"]["random_investigations_fraud_loss_sum"] == pytest.approx(180)


def test_tie_goes_to_smaller_event_id(spark):
    queue = evaluation.review_queue(_rows(spark), 2).where(F.col("year_month") == "2017_2").collect()
    assert sorted(r["eventId"] for r in queue) == ["e6", "e7"]


def test_worked_summary(spark):
    row = evaluation.evaluate(_rows(spark), 2).first()
    assert row["average_txn_count"] == 4.5 and row["average_fraud_count"] == 2.5
    assert row["month_list"] == ["2017_1", "2017_2"]
    assert row["full_txns_amount"] == 800 and row["full_fraud"] == 710 and row["fraud_loss"] == 310
    assert row["baseline_fraud_loss"] == pytest.approx(390)
    assert row["prevented_fraud_loss"] == 400
    assert row["baseline_prevented_fraud_loss"] == pytest.approx(320)
    assert row["relative_prevented_loss"] == pytest.approx(1.25)
    reduction = evaluation.loss_reduction_vs_random(evaluation.monthly_fraud_loss(_rows(spark), 2)).first()
    assert reduction["months"] == 2 and reduction["reduction_in_loss"] == pytest.approx(0.238095, abs=1e-6)


def test_capacity_covering_every_row_loses_nothing(spark):
    row = evaluation.evaluate(_rows(spark), 5).first()
    assert row["fraud_loss"] == 0 and row["baseline_fraud_loss"] == 0
    assert row["relative_prevented_loss"] == 1.0


def test_capacity_sweep_never_loses_more_with_more_capacity(spark):
    sweep = sorted(evaluation.capacity_sweep(_rows(spark), [0, 1, 2, 3, 5]).collect(), key=lambda r: r["capacity"])
    losses = [r["fraud_loss"] for r in sweep]
    baselines = [r["baseline_fraud_loss"] for r in sweep]
    assert all(x >= y for x, y in zip(losses, losses[1:]))
    assert all(x >= y - 1e-9 for x, y in zip(baselines, baselines[1:]))
    assert sweep[0]["fraud_loss"] == 710 and sweep[0]["relative_prevented_loss"] is None


def test_a_queue_longer_than_map_tasks_cut(spark):
    rows = spark.range(5000).select(
        F.lit("2024-01").alias("year_month"), F.col("id").cast("string").alias("eventId"), (F.col("id") % 1700).cast("double").alias("score")
    )
    queue = [(r["eventId"], r["review_rank"]) for r in evaluation.review_queue(rows, 1500).collect()]
    best = sorted(range(5000), key=lambda i: (-(i % 1700), str(i)))[:1500]
    assert sorted(queue, key=lambda q: q[1]) == [(str(i), rank) for rank, i in enumerate(best, 1)]


def test_bad_inputs_are_rejected(spark):
    with pytest.raises(ValueError):
        evaluation.monthly_fraud_loss(_rows(spark), -1)
    with pytest.raises(ValueError):
        evaluation.random_review_simulation(_rows(spark), 2, 0)
    unknown = _rows(spark, [("x", 0.5, -1, 10.0, 1)])
    with pytest.raises(Exception):
        evaluation.monthly_fraud_loss(unknown, 1).collect()


def test_simulated_baseline_within_bound(spark):
    data = []
    for m in (1, 2, 3):
        for i in range(400):
            fraud = 1 if (i * 7 + m) % 23 == 0 else 0
            data.append((f"m{m}e{i:04d}", 0.5, fraud, float(5 + (i * 13) % 200), m))
    rows = _rows(spark, data)
    capacity, draws = 37, 200
    sim = {r["year_month"]: r for r in evaluation.random_review_simulation(rows, capacity, draws, "salt").collect()}
    exact = {r["year_month"]: r for r in evaluation.monthly_fraud_loss(rows, capacity).collect()}
    for month, r in sim.items():
        values = [a * f for _, _, f, a, mm in data if f"2017_{mm}" == month]
        n = len(values)
        mean = sum(values) / n
        s2 = sum((v - mean) ** 2 for v in values) / n
        bound = 5 * math.sqrt(capacity * s2 * (n - capacity) / (n - 1) / draws) + 1e-6
        assert abs(r["random_investigations_fraud_loss_sum"] - exact[month]["random_investigations_fraud_loss_sum"]) <= bound
    again = {r["year_month"]: r["random_investigations_fraud_loss_sum"] for r in
             evaluation.random_review_simulation(rows.repartition(3), capacity, draws, "salt").collect()}
    assert again == {m: r["random_investigations_fraud_loss_sum"] for m, r in sim.items()}


def test_short_month_loses_nothing_under_random_review(spark):
    sim = evaluation.random_review_simulation(_rows(spark), 5, 10).collect()
    assert all(r["random_investigations_fraud_loss_sum"] == 0 for r in sim)


def test_precision_recall_points(spark):
    df = spark.createDataFrame(
        [("m", "a", 0.9, 1), ("m", "b", 0.8, 0), ("m", "c", 0.8, 1), ("m", "d", 0.1, 0), ("none", "x", 0.3, 0)],
        "modelName string, eventId string, score double, is_fraud_flag int",
    )
    points = sorted(
        ((r["recall"], r["precision"], r["lift"]) for r in evaluation.precision_recall_lift(df).collect()),
    )
    assert points == [
        (0.0, 1.0, 2.0),
        (0.5, 1.0, 2.0),
        (1.0, 0.5, 1.0),
        (1.0, pytest.approx(2 / 3), pytest.approx(4 / 3)),
    ]


def test_weights_on_worked_labels(spark):
    df = spark.createDataFrame(
        [("a", 1, 50.0), ("b", 0, 200.0), ("c", 0, 10.0), ("d", 1, 100.0)],
        "eventId string, is_fraud_flag int, transactionAmount double",
    )
    cw = {r["eventId"]: r["weight"] for r in class_weights(df).collect()}
    assert cw == {"a": 2.0, "b": 1.0, "c": 1.0, "d": 2.0}
    aw = {r["eventId"]: r["weight"] for r in amount_weights(df).collect()}
    assert aw == {"a": 0.5, "b": 1.0, "c": 1.0, "d": 1.0}
    with pytest.raises(ValueError):
        class_weights(df.where(F.col("is_fraud_flag") == 0))
    refunds = spark.createDataFrame([("a", 1, -50.0), ("b", 0, 100.0)], "eventId string, is_fraud_flag int, transactionAmount double")
    assert {r["eventId"]: r["weight"] for r in amount_weights(refunds).collect()}["a"] == 1.0


def test_nothing_scored_still_gives_a_row_per_capacity(spark):
    rows = evaluation.scored_rows(transactions(spark, []), reports(spark, []), scores(spark, []))
    summary = evaluation.evaluate(rows, 7).collect()
    assert len(summary) == 1 and summary[0]["month_list"] == [] and summary[0]["relative_prevented_loss"] is None
    assert (summary[0]["monthly_investigative_capacity"], summary[0]["full_fraud"]) == (7, 0.0)
    assert {r["capacity"] for r in evaluation.capacity_sweep(rows, [0, 5]).collect()} == {0, 5}

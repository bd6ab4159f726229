"""Model presets: scores are probabilities, ignore the label, survive a reload, and fail on
unknown presets and missing features."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frauddesk.operators.encoding import fit_frequency_encoding
from frauddesk.operators.features import model_dataset
from frauddesk.operators.evaluation import evaluate, evaluation_rows
from frauddesk.operators import models
from frauddesk.operators.models import PRESETS, learner_input, load_model, model_features, permuted, predict_scores, save_model, train_gbt, train_logistic
from frauddesk.plans import jobs
from frauddesk.plans.runs import prepare_run
from frauddesk.sources.tables import read_reports, read_transactions
from tests.conftest import data_root


@pytest.fixture(scope="module")
def dataset(spark):
    folder = os.path.join(data_root(), "sf0.001")
    txns = read_transactions(spark, folder)
    dictionary = fit_frequency_encoding(txns, ["posEntryMode"])
    return model_dataset(txns, read_reports(spark, folder), dictionary).persist()


def test_scores_are_probabilities_and_ignore_the_label(spark, dataset, scratch):
    model = train_gbt(dataset, "v0.0")
    assert model_features(model) == [c for c in dataset.columns if c not in ("eventId", "is_fraud_flag")]
    scores = {r["eventId"]: r["score"] for r in predict_scores(model, dataset).collect()}
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    flipped = dataset.withColumn("is_fraud_flag", 1 - F.col("is_fraud_flag"))
    reordered = flipped.select(*reversed(flipped.columns))
    assert {r["eventId"]: r["score"] for r in predict_scores(model, reordered).collect()} == scores
    path = save_model(model, f"{scratch}/model")
    again = {r["eventId"]: r["score"] for r in predict_scores(load_model(path), dataset).collect()}
    assert all(abs(again[k] - v) <= 1e-12 for k, v in scores.items())


def test_same_seed_same_scores(spark, dataset):
    a = {r["eventId"]: r["score"] for r in predict_scores(train_gbt(dataset, "v0.2"), dataset).collect()}
    b = {r["eventId"]: r["score"] for r in predict_scores(train_gbt(dataset, "v0.2"), dataset).collect()}
    assert a == b


def test_unknown_preset_and_missing_feature(spark, dataset):
    with pytest.raises(ValueError):
        train_gbt(dataset, "v9.9")
    model = train_gbt(dataset, "v0.0")
    with pytest.raises(ValueError):
        predict_scores(model, dataset.drop("txn_hour"))


def test_logistic_baseline_scores(spark, dataset):
    labelled = dataset.withColumn("label", F.col("is_fraud_flag"))
    features = ["txn_month", "txn_hour", "transactionAmount", "availableCash", "posEntryMode"]
    model = train_logistic(labelled, features, "label")
    scores = predict_scores(model, labelled).collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in scores)


@pytest.mark.parametrize("preset", sorted(PRESETS))
def test_scores_do_not_depend_on_how_rows_are_laid_out(spark, scratch, preset):
    folder = os.path.join(data_root(), "sf0.01")
    txns = read_transactions(spark, folder)
    rows = model_dataset(txns, read_reports(spark, folder), fit_frequency_encoding(txns, ["posEntryMode"]), validate=False)
    rows.write.parquet(f"{scratch}/one")
    one = spark.read.parquet(f"{scratch}/one")
    assert one.count() > 32_768  # several partitions, and more rows than MLlib picks candidate splits from
    one.repartition(13, "txn_hour", "eventId").sortWithinPartitions(F.desc("transactionAmount")).write.parquet(f"{scratch}/other")
    scores = []
    for data in (one, spark.read.parquet(f"{scratch}/other")):
        model = train_gbt(data, preset, rounds=3)
        scores.append({r["eventId"]: r["score"] for r in predict_scores(model, one).collect()})
    assert scores[0].keys() == scores[1].keys()
    assert max(abs(scores[1][event] - score) for event, score in scores[0].items()) <= 1e-9


def test_copies_of_a_training_row_become_weight(spark):
    rows = [("a", 1.0, 0.0, 0.5)] * 5 + [("b", 1.0, 0.0, 0.5), ("c", None, 1.0, 2.0)]
    data = spark.createDataFrame(rows, "eventId string, x double, _label double, w double")
    assert sorted(map(tuple, learner_input(data, ["_label"], "w").collect())) == [(0.0, 0.5), (0.0, 2.5), (1.0, 2.0)]
    assert sorted(map(tuple, learner_input(data, ["_label"]).collect())) == [(0.0, 1.0), (0.0, 5.0), (1.0, 1.0)]


def test_logistic_baseline_scores_every_test_row(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = jobs.extended_transactions(spark, folder).count()
    scores = jobs.train_logistic_baseline(spark, folder).collect()
    assert len(scores) == -(-rows * 3 // 10) - 1 and all(0 <= r["score"] <= 1 for r in scores)


def test_permuting_keeps_all_rows_and_values_and_ignores_noise(spark):
    rows = [(f"e{i:04d}", float(i), float(i % 7), int(i >= 900)) for i in range(1000)]
    data = spark.createDataFrame(rows, "eventId string, size double, noise double, is_fraud_flag int")
    mixed = sorted(map(tuple, permuted(data, "size", "a").collect()))
    assert [(r[0], r[2], r[3]) for r in mixed] == [(r[0], r[2], r[3]) for r in rows]
    assert sorted(r[1] for r in mixed) == [r[1] for r in rows] and sum(a[1] == b[1] for a, b in zip(mixed, rows)) < 20
    assert mixed == sorted(map(tuple, permuted(data.repartition(7), "size", "a").collect()))
    model = train_gbt(data, "v0.0")
    scores = lambda d: {r["eventId"]: r["score"] for r in predict_scores(model, d).collect()}
    before = scores(data)
    moved = {c: sum(abs(s - before[e]) for e, s in scores(permuted(data, c, "a")).items()) for c in ("noise", "size")}
    assert moved["noise"] < 0.05 * moved["size"]


def test_presets_beat_random_review(spark, scratch):
    folder = os.path.join(data_root(), "sf0.1")
    run = prepare_run(spark, read_transactions(spark, folder), read_reports(spark, folder), "quality", scratch)
    for preset in ("v0.1", "v0.2", "v0.3"):
        scores = predict_scores(train_gbt(run.train_dataset, preset), run.validate_dataset)
        found = evaluate(evaluation_rows(scores, run.validate_dataset, run.validate), 120).first()
        assert found["average_txn_count"] > 1200 and found["relative_prevented_loss"] > 1, preset


def test_merged_rows_give_the_trees_of_single_rows(spark, dataset, monkeypatch):
    features = ["txn_month", "txn_hour", "posEntryMode"]
    single = {r["eventId"]: r["score"] for r in predict_scores(train_gbt(dataset, "v0.1", features), dataset).collect()}
    monkeypatch.setattr(models, "MERGE_ABOVE", 0)
    merged = {r["eventId"]: r["score"] for r in predict_scores(train_gbt(dataset, "v0.1", features), dataset).collect()}
    assert merged == pytest.approx(single, abs=1e-9)


def test_merged_input_is_bounded_by_bins(spark, dataset, monkeypatch, scratch):
    monkeypatch.setattr(models, "MERGE_ABOVE", 0)
    model = load_model(save_model(train_gbt(dataset, "v0.3", ["transactionAmount"]), f"{scratch}/binned"))
    assert model_features(model) == ["transactionAmount"]
    assert predict_scores(model, dataset).select("score").distinct().count() <= models.MAX_BINS
    data = dataset.select("eventId", "transactionAmount", F.col("is_fraud_flag").alias("_label"))
    bins = models.feature_bins(data, ["transactionAmount"], data.count())
    merged = models.merged_input(bins.transform(data), ["transactionAmount" + models.BINNED, "_label"])
    assert merged.count() <= 2 * models.MAX_BINS
    assert merged.agg(F.sum(models.WEIGHT)).first()[0] == data.count()


def test_large_inputs_have_large_partitions():
    assert [models.partitions_for(n) for n in (0, 1, 300_000, 1 << 20)] == [1, 1, 10, 32]
    assert models.partitions_for(170_000_000) < 400

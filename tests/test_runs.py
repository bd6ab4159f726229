"""Whole runs: every stage writes its output, and the summary obeys its laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from frauddesk.operators import evaluation, models
from frauddesk.operators.models import load_model, model_features, save_model, train_gbt
from frauddesk.plans import runs
from frauddesk.sources.tables import read_reports, read_transactions
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(data_root(), "sf0.01")
    return read_transactions(spark, folder), read_reports(spark, folder)


def test_end_to_end_run_writes_every_stage(spark, tables, scratch):
    txns, reps = tables
    summary = runs.end_to_end_run(spark, txns, reps, "run-t1", scratch, preset="v0.0", capacity=10, draws=50).first()
    folder = os.path.join(scratch, "run-t1")
    for name in ["transactions/split=train", "transactions/split=validate", "fraud_reports",
                 "encoding_dictionary.json", "dataset_train", "dataset_validate", "model_v0.0",
                 "predictions_v0.0", "summary_v0.0.json"]:
        assert os.path.exists(os.path.join(folder, name)), name
    assert not os.path.exists(os.path.join(folder, "transactions", "split=train", "split"))
    validate = spark.read.parquet(os.path.join(folder, "transactions", "split=validate"))
    assert validate.count() == math.floor(txns.count() * 0.3)
    constant_scores = validate.select("eventId", F.lit("m").alias("modelName"), F.lit(0.5).alias("score"))
    rows = evaluation.scored_rows(validate, reps, constant_scores, "m")
    exact = evaluation.evaluate(rows, 10).first()
    assert summary["month_list"] == exact["month_list"]
    assert summary["average_txn_count"] == pytest.approx(exact["average_txn_count"])
    assert summary["full_fraud"] == pytest.approx(exact["full_fraud"])
    assert summary["full_txns_amount"] == pytest.approx(exact["full_txns_amount"])
    assert summary["prevented_fraud_loss"] == pytest.approx(summary["full_fraud"] - summary["fraud_loss"])
    saved = spark.read.json(os.path.join(folder, "summary_v0.0.json")).first()
    assert saved["relative_prevented_loss"] == pytest.approx(summary["relative_prevented_loss"])


def test_split_without_validation_writes_no_validation_folder(spark, tables, scratch):
    txns, reps = tables
    train, validate, _ = runs.ingest_and_split(spark, txns, reps, scratch, "salt", fraction=-1.0)
    assert validate is None and train.count() == txns.count()
    assert not os.path.exists(os.path.join(scratch, "transactions", "split=validate"))


def test_repeated_runs_and_selection_mechanics(spark, tables, scratch):
    txns, reps = tables
    comparison = runs.model_comparison(spark, txns, reps, ["a", "b"], scratch, presets=["v0.0"], capacity=10, draws=20)
    row = comparison.first()
    assert row["preset"] == "v0.0" and row["runs"] == 2
    assert row["ratio_min"] <= row["ratio_mean"] <= row["ratio_max"] and row["ratio_std"] >= 0
    metrics = runs.final_loss_metrics(spark, txns, reps, ["a", "b"], scratch, preset="v0.0", capacity=10).first()
    assert set(spark.read.parquet(f"{scratch}/loss_metrics/a/transactions").columns) == {*runs.RUN_COLUMNS, "split"}
    assert metrics["runs"] == 2 and metrics["model_reduction_mean"] <= 1
    steps = runs.forward_feature_selection(
        spark, txns, reps, "a", scratch, preset="v0.0", candidates=["transactionAmount", "txn_hour"], capacity=10
    ).collect()
    assert 1 <= len(steps) <= 2
    ratios = [s["relative_prevented_loss"] for s in steps]
    assert ratios == sorted(ratios) and steps[-1]["features"] == [s["feature"] for s in steps]


def test_compared_ratio_is_the_one_of_a_run_alone(spark, tables, scratch):
    txns, reps = tables
    presets, settings = ["v0.0", "v0.3"], {"capacity": 30, "draws": 20}
    compared = runs.model_comparison(spark, txns, reps, ["x"], f"{scratch}/both", presets=presets, **settings)
    for row in compared.collect():
        alone = runs.end_to_end_run(spark, txns, reps, "x", scratch + row["preset"], row["preset"], **settings).first()
        assert row["ratio_mean"] == pytest.approx(alone["relative_prevented_loss"], rel=1e-9)


def test_runs_without_a_ratio_are_counted(spark, tables, scratch):
    txns, reps = tables
    row = runs.model_comparison(spark, txns, reps, ["x"], scratch, presets=["v0.0"], capacity=0, draws=1).first()
    assert (row["runs"], row["ratio_mean"], row["ratio_min"]) == (1, None, None)  # nothing reviewed, nothing prevented


def test_jobs_write_their_outputs(spark, scratch):
    from frauddesk.plans import jobs

    folder = os.path.join(data_root(), "sf0.001")
    split = jobs.ingest_and_split(spark, folder, out=f"{scratch}/split")
    assert {r["split"] for r in split.select("split").distinct().collect()} == {"train", "validate"}
    for side in ("train", "validate"):
        part = spark.read.parquet(f"{scratch}/split/transactions/split={side}")
        assert "split" not in part.columns and part.count() > 0
    assert spark.read.parquet(f"{scratch}/split/fraud_reports").count() == spark.read.parquet(
        os.path.join(folder, "fraud_reports.parquet")
    ).count()
    only = jobs.train_only_split(spark, folder, out=f"{scratch}/only")
    assert only.count() == spark.read.parquet(os.path.join(folder, "transactions.parquet")).count()
    assert not os.path.exists(f"{scratch}/only/transactions/split=validate")
    with pytest.raises(ValueError):
        jobs.train_only_split(spark, folder, fraction=0.3)
    jobs.stored_encoding_apply(spark, folder, out=f"{scratch}/encoded")
    quarantine = spark.read.parquet(f"{scratch}/encoded/quarantine")
    assert quarantine.count() > 0 and "failed_features" in quarantine.columns
    summary = jobs.evaluate_results(spark, folder, out=f"{scratch}/summary.json").first()
    saved = spark.read.json(f"{scratch}/summary.json").first()
    assert saved["month_list"] == summary["month_list"]
    jobs.frequency_encoding_fit(spark, folder, out=f"{scratch}/dictionary.json")
    assert spark.read.text(f"{scratch}/dictionary.json").first()[0].startswith('{"posEntryMode":{')


def test_jobs_without_a_target_write_to_a_folder_of_their_own(spark, scratch, monkeypatch):
    from frauddesk.plans import jobs

    made = []

    def new_folder(_, label):
        made.append(f"{scratch}/{label}-{len(made)}")
        return made[-1]

    monkeypatch.setattr(jobs, "new_run_folder", new_folder)
    folder = os.path.join(data_root(), "sf0.001")
    for job in (
        jobs.ingest_and_split,
        jobs.train_only_split,
        jobs.labels_ingest,
        jobs.frequency_encoding_fit,
        jobs.model_dataset_job,
        jobs.unlabelled_dataset,
        jobs.stored_encoding_apply,
        jobs.evaluate_results,
    ):
        before = len(made)
        assert job(spark, folder).count() > 0
        assert len(made) > before and all(os.path.isdir(path) for path in made[before:]), job.__name__


def test_a_saved_model_scores_a_whole_folder(spark, tables, scratch):
    from frauddesk.plans import jobs

    txns, reps = tables
    run = runs.prepare_run(spark, txns, reps, "saved", scratch)
    model = save_model(train_gbt(run.train_dataset, "v0.0"), f"{scratch}/model")
    dictionary = f"{scratch}/saved/encoding_dictionary.json"
    folder = os.path.join(data_root(), "sf0.01")
    scores = jobs.predict_scores_job(spark, folder, model_path=model, dictionary_path=dictionary, out=f"{scratch}/scores")
    assert scores.count() == txns.count() == spark.read.parquet(f"{scratch}/scores").count()
    with pytest.raises(ValueError):
        jobs.predict_scores_job(spark, folder, model_path=model)


def test_later_reports_never_change_out_of_time_scores(spark, tables, scratch):
    txns, reps = tables
    ledger = runs.out_of_time_run(spark, txns, reps, f"{scratch}/all", preset="v0.0").collect()
    assert [r["year_month"] for r in ledger] == ["2022_1"]
    since = txns.where("transactionTime >= timestamp_ntz'2022-01-01'").select("eventId").distinct()
    assert ledger[0]["txn_count"] == since.count()
    known = reps.where("reportedTime < timestamp_ntz'2022-01-01'")
    without = runs.out_of_time_run(spark, txns, known, f"{scratch}/known", preset="v0.0").first()
    assert without["fraud_count"] < ledger[0]["fraud_count"]
    both = [spark.read.parquet(f"{scratch}/{side}/predictions") for side in ("all", "known")]
    assert both[0].exceptAll(both[1]).count() == 0 and both[0].count() == since.count()
    with pytest.raises(ValueError):
        runs.out_of_time_run(spark, txns, reps, f"{scratch}/none", cut="2030-01-01")


def test_tuning_picks_one_setting_and_saves_its_model(spark, tables, scratch):
    txns, reps = tables
    found = runs.tune_boosted_trees(spark, txns, reps, scratch, depths=(2, 3), rounds=(1, 2), capacity=10).collect()
    assert {(r["max_depth"], r["rounds"]) for r in found} == {(2, 1), (2, 2), (3, 1), (3, 2)}
    best = [r for r in found if r["is_best"] == 1]
    assert len(best) == 1 and best[0]["ratio_mean"] == max(r["ratio_mean"] for r in found)
    assert all(r["folds"] == 3 and r["ratio_std"] >= 0 for r in found)
    model = load_model(f"{scratch}/model")
    assert model.stages[-1].getNumTrees == best[0]["rounds"] and "eventId" not in model_features(model)
    dealt = spark.read.parquet(f"{scratch}/dataset").groupBy("eventId").agg(F.countDistinct("fold").alias("n"))
    assert dealt.where("n > 1").count() == 0


def test_history_features_change_only_the_prevented_value(spark, tables, scratch):
    txns, reps = tables
    found = runs.history_enriched_run(spark, txns, reps, scratch, preset="v0.1", capacity=20)
    months = {}
    for r in found.collect():
        months.setdefault(r["year_month"], {})[r["feature_set"]] = r.asDict()
    for sets in months.values():
        assert sets.keys() == {"base", "history"}
        for name in ("txn_count", "txns_sum", "fraud_count", "full_fraud_sum", "random_investigations_fraud_loss_sum"):
            assert sets["base"][name] == sets["history"][name]
    base, history = (model_features(load_model(f"{scratch}/model_{name}")) for name in ("base", "history"))
    assert set(base) < set(history) and "merchant_frauds" in history and "seconds_since_previous" in history
    later = spark.read.parquet(f"{scratch}/dataset_later")
    assert later.where("seconds_since_previous IS NULL").isEmpty()
    assert spark.read.parquet(f"{scratch}/predictions/history").count() == later.count() == later.select("eventId").distinct().count()


def test_history_is_kept_only_in_the_dataset(spark, tables, scratch):
    txns, reps = tables
    runs.history_enriched_run(spark, txns, reps, scratch, preset="v0.0", capacity=20)
    assert "history" not in os.listdir(scratch)
    dataset = spark.read.parquet(f"{scratch}/dataset")
    assert dataset.where("_later").count() == spark.read.parquet(f"{scratch}/dataset_later").count()
    assert dataset.select("eventId").distinct().count() == txns.select("eventId").distinct().count()


def test_permuting_features_costs_prevented_value(spark, tables, scratch):
    txns, reps = tables
    found = runs.permutation_importance(spark, txns, reps, "p", scratch, preset="v0.3", capacity=60).collect()
    assert sorted(r["feature"] for r in found) == sorted(model_features(load_model(f"{scratch}/importance/p/model_v0.3")))
    whole = found[0]["unchanged_prevented_loss"]
    assert whole > 0 and max(r["importance"] for r in found) > 0.1
    assert all(r["importance"] == pytest.approx(1 - r["prevented_fraud_loss"] / whole) for r in found)


def test_all_features_share_one_pairing_of_events(spark, tables, scratch, monkeypatch):
    numbered = []
    monkeypatch.setattr(models, "number_rows", lambda *args, f=models.number_rows: numbered.append(args) or f(*args))
    found = runs.permutation_importance(spark, *tables, "q", scratch, preset="v0.0", capacity=60).count()
    assert found > 2 and len(numbered) == 2


def test_events_written_once_give_the_same_summary(spark, tables, scratch):
    run = runs.prepare_run(spark, *tables, "once", scratch)
    joined = runs.train_and_evaluate(spark, run, "v0.0", 10, draws=None, label="joined").first()
    run = runs.with_events(spark, run)
    assert run.events.count() == run.validate.select("eventId").distinct().count()
    assert runs.train_and_evaluate(spark, run, "v0.0", 10, draws=None, label="once").first() == joined


def test_a_split_is_written_side_by_side(spark, scratch):
    rows = spark.createDataFrame([("a", "train"), ("b", "validate"), ("a", "train")], "eventId string, split string")
    path = runs.write_split(rows, f"{scratch}/both")
    assert [r["eventId"] for r in spark.read.parquet(f"{path}/split=train").collect()] == ["a", "a"]
    assert spark.read.parquet(f"{path}/split=validate").columns == ["eventId"]
    assert os.listdir(runs.write_split(rows, f"{scratch}/one", ["train"])) == ["split=train"]

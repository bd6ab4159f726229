"""The whole job for one run id, and repeated runs that compare presets and features.

A run splits the transactions with its id as salt, fits the entry-mode encoding on the
training rows only, builds both model datasets, trains a preset, scores the validation rows
and evaluates them. Every stage writes its output under the run's folder and the next stage
reads it back, so a failure stops the run at that stage and each stage's lineage starts from
files, not from the whole plan before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frauddesk.functions.hashing import salted_hash
from frauddesk.operators.accounts import account_history_features
from frauddesk.operators.encoding import fit_frequency_encoding
from frauddesk.operators.evaluation import (
    DEFAULT_CAPACITY,
    DEFAULT_DRAWS,
    evaluate,
    evaluation_rows,
    monthly_fraud_loss,
    random_review_simulation,
    scored_rows,
    with_month_columns,
)
from frauddesk.operators.features import model_dataset
from frauddesk.operators.known_fraud import known_fraud_features
from frauddesk.operators.labels import dedup_events
from frauddesk.operators.models import (
    load_model,
    model_features,
    partner_value,
    predict_scores,
    preset_config,
    save_model,
    train_gbt,
    training_features,
    with_partners,
)
from frauddesk.operators.sampling import hash_split
from frauddesk.plans.storage import join_path
from frauddesk.schemas import REPORT_TYPES, SUMMARY_COLUMNS
from frauddesk.sources.sinks import read_encoding_json, write_encoding_json, write_parquet, write_summary_json
from frauddesk.sources.tables import cast_by_name

PRESET_NAMES = ["v0.0", "v0.1", "v0.2", "v0.3"]

#: Model fits submitted to the cluster at the same time by the repeated-run jobs.
PARALLEL_FITS = 8


def _in_parallel(tasks: Sequence[Callable[[], object]], workers: int = PARALLEL_FITS) -> list:
    """Run independent Spark jobs from several driver threads, as MLlib's tuning does, so that
    small fits share the cluster instead of queueing; results keep the order of ``tasks``."""
    if workers <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


@dataclass
class PreparedRun:
    """The written inputs of a run: split sides, reports, dictionary and both datasets."""

    run_id: str
    folder: str
    train: DataFrame
    validate: DataFrame
    reports: DataFrame
    dictionary: DataFrame
    train_dataset: DataFrame
    validate_dataset: DataFrame
    events: DataFrame | None = None


#: Columns that a run reads; the others need not be written again for each of many runs.
RUN_COLUMNS = ["eventId", "transactionTime", "posEntryMode", "transactionAmount", "availableCash"]
#: What an evaluation needs to know of a scored event.
EVENT_COLUMNS = ["transactionTime", "transactionAmount", "is_fraud_flag"]


def write_split(split: DataFrame, path: str, sides: Sequence[str] = ("train", "validate")) -> str:
    """Write each side of a split to its own folder of ``path``, without the ``split`` column.

    The sides are written one after the other: a single write partitioned by the split would
    first sort all rows of a task by it, in memory that grows with the task's input.
    """
    for side in sides:
        write_parquet(split.where(F.col("split") == side).drop("split"), join_path(path, f"split={side}"))
    return path


def ingest_and_split(
    spark: SparkSession,
    transactions: DataFrame,
    reports: DataFrame,
    folder: str,
    salt: str,
    fraction: float = 0.3,
) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Split and write the transactions and the typed reports; returns them read back.

    With ``fraction <= -0.5`` only the training side exists and no validation folder is written.
    """
    write_split(hash_split(transactions, salt=salt, fraction=fraction), join_path(folder, "transactions"), ["train", "validate"] if fraction > -0.5 else ["train"])
    train = spark.read.parquet(join_path(folder, "transactions", "split=train"))
    validate = None
    if fraction > -0.5:
        validate = spark.read.parquet(join_path(folder, "transactions", "split=validate"))
    typed = cast_by_name(reports, REPORT_TYPES, keep_extra=False)
    write_parquet(typed, join_path(folder, "fraud_reports"))
    return train, validate, spark.read.parquet(join_path(folder, "fraud_reports"))


def prepare_run(
    spark: SparkSession,
    transactions: DataFrame,
    reports: DataFrame,
    run_id: str,
    out_dir: str,
    fraction: float = 0.3,
) -> PreparedRun:
    """Split, write reports, fit and write the dictionary, and build both model datasets.

    The dictionary is fitted on the training rows, so only the validation rows need a
    coverage check; a validation value unseen in training stops the run.
    """
    folder = join_path(out_dir, run_id)
    train, validate, typed_reports = ingest_and_split(spark, transactions, reports, folder, run_id, fraction)
    if validate is None:
        raise ValueError("a run needs a validation set; use a fraction in (0, 1)")
    dictionary_path = join_path(folder, "encoding_dictionary.json")
    write_encoding_json(fit_frequency_encoding(train, ["posEntryMode"]), dictionary_path)
    dictionary = read_encoding_json(spark, dictionary_path)
    write_parquet(model_dataset(train, typed_reports, dictionary, validate=False), join_path(folder, "dataset_train"))
    write_parquet(model_dataset(validate, typed_reports, dictionary), join_path(folder, "dataset_validate"))
    return PreparedRun(
        run_id=run_id,
        folder=folder,
        train=train,
        validate=validate,
        reports=typed_reports,
        dictionary=dictionary,
        train_dataset=spark.read.parquet(join_path(folder, "dataset_train")),
        validate_dataset=spark.read.parquet(join_path(folder, "dataset_validate")),
    )


def with_events(spark: SparkSession, run: PreparedRun) -> PreparedRun:
    """Write the run's validation events, each once with its features, time and flag.

    Models are then scored and evaluated on them without a join for every model.
    """
    flags = run.validate_dataset.groupBy("eventId").agg(
        F.max("is_fraud_flag").alias("is_fraud_flag"),
        *[F.first(c).alias(c) for c in training_features(run.validate_dataset)],
    )
    times = dedup_events(run.validate.select("eventId", "transactionTime"))
    path = write_parquet(flags.join(times, "eventId"), join_path(run.folder, "events"))
    return replace(run, events=spark.read.parquet(path))


def random_baseline(spark: SparkSession, run: PreparedRun, capacity: int, draws: int) -> DataFrame:
    """Simulated random review of a run's validation rows, written once under the run's folder.

    It depends on no model, so every preset trained on the run shares it.
    """
    if run.events is not None:
        rows = with_month_columns(run.events.select("eventId", F.lit(0.0).alias("score"), *EVENT_COLUMNS))
    else:
        everyone = run.validate_dataset.select("eventId", F.lit(0.0).alias("score"))
        rows = evaluation_rows(everyone, run.validate_dataset, run.validate)
    path = join_path(run.folder, "random_review")
    write_parquet(random_review_simulation(rows, capacity, draws, run.run_id), path)
    return spark.read.parquet(path)


def train_and_evaluate(
    spark: SparkSession,
    run: PreparedRun,
    preset: str = "v0.3",
    capacity: int = DEFAULT_CAPACITY,
    draws: int | None = DEFAULT_DRAWS,
    features: Sequence[str] | None = None,
    label: str | None = None,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Train a preset on a prepared run, score its validation rows and write the summary.

    With ``draws`` None the baseline is the exact random-review expectation; ``baseline`` is the run's
    :func:`random_baseline` where it is already known. Returns the written summary.
    """
    preset_config(preset)
    name = label or preset
    model_path = join_path(run.folder, f"model_{name}")
    save_model(train_gbt(run.train_dataset, preset, features=features), model_path)
    predictions_path = join_path(run.folder, f"predictions_{name}")
    if run.events is not None:
        write_parquet(predict_scores(load_model(model_path), run.events, keep=EVENT_COLUMNS), predictions_path)
        rows = with_month_columns(spark.read.parquet(predictions_path))
    else:
        write_parquet(predict_scores(load_model(model_path), run.validate_dataset), predictions_path)
        rows = evaluation_rows(spark.read.parquet(predictions_path), run.validate_dataset, run.validate)
    summary = evaluate(rows, capacity, draws=draws, salt=run.run_id, simulated=baseline)
    summary_path = join_path(run.folder, f"summary_{name}.json")
    write_summary_json(summary, summary_path)
    return spark.read.schema(summary.schema).json(summary_path).select(*SUMMARY_COLUMNS)


def end_to_end_run(
    spark: SparkSession,
    transactions: DataFrame,
    reports: DataFrame,
    run_id: str,
    out_dir: str,
    preset: str = "v0.3",
    fraction: float = 0.3,
    capacity: int = DEFAULT_CAPACITY,
    draws: int = DEFAULT_DRAWS,
) -> DataFrame:
    """Run every stage for one run id and return the one-row summary.

    Outputs under ``out_dir/run_id``: the split sides, typed reports, the dictionary as JSON,
    both model datasets, the model, the predictions and the summary JSON.
    """
    preset_config(preset)
    run = prepare_run(spark, transactions, reports, run_id, out_dir, fraction)
    return train_and_evaluate(spark, run, preset, capacity, draws)


#: Fields of the summary files that the comparisons read back; a ratio may be NULL in all of them.
_COMPARED = "preset string, run_id string, relative_prevented_loss double"


def model_comparison(
    spark: SparkSession,
    transactions: DataFrame,
    reports: DataFrame,
    run_ids: Sequence[str],
    out_dir: str,
    presets: Sequence[str] = PRESET_NAMES,
    capacity: int = DEFAULT_CAPACITY,
    draws: int = DEFAULT_DRAWS,
) -> DataFrame:
    """Mean, population spread and range of each preset's prevented-loss ratio over runs.

    Each run id's split and datasets are built once and shared by all presets; each summary
    is the one that run id and preset give alone. Runs are prepared, and models fitted, a few
    at a time from driver threads.
    """
    for p in presets:
        preset_config(p)

    def prepare(run_id: str) -> tuple[PreparedRun, DataFrame]:
        run = prepare_run(spark, transactions.select(*RUN_COLUMNS), reports, run_id, join_path(out_dir, "comparison"))
        run = with_events(spark, run)
        return run, random_baseline(spark, run, capacity, draws)

    prepared = _in_parallel([lambda r=r: prepare(r) for r in run_ids])

    def fit(run: PreparedRun, baseline: DataFrame, preset: str) -> str:
        summary = train_and_evaluate(spark, run, preset, capacity, draws, baseline=baseline)
        path = join_path(run.folder, f"comparison_{preset}.json")
        write_summary_json(
            summary.select(F.lit(preset).alias("preset"), F.lit(run.run_id).alias("run_id"), "relative_prevented_loss"),
            path,
        )
        return path

    paths = _in_parallel([lambda r=r, b=b, p=p: fit(r, b, p) for r, b in prepared for p in presets])
    ratios = spark.read.schema(_COMPARED).json(paths)
    r = F.col("relative_prevented_loss")
    return ratios.groupBy("preset").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(r).alias("ratio_mean"),
        F.stddev_pop(r).alias("ratio_std"),
        F.min(r).alias("ratio_min"),
        F.max(r).alias("ratio_max"),
    )


def final_loss_metrics(
    spark: SparkSession,
    transactions: DataFrame,
    reports: DataFrame,
    run_ids: Sequence[str],
    out_dir: str,
    preset: str = "v0.3",
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Over repeated runs of a preset with the exact random-review baseline: mean and
    population spread of the fraud share of value and of the loss reductions."""
    def one_run(run_id: str) -> str:
        run = prepare_run(spark, transactions.select(*RUN_COLUMNS), reports, run_id, join_path(out_dir, "loss_metrics"))
        summary = train_and_evaluate(spark, run, preset, capacity, draws=None, label=f"{preset}_exact")
        path = join_path(run.folder, f"loss_metrics_{preset}.json")
        write_summary_json(summary.select(F.lit(run_id).alias("run_id"), *SUMMARY_COLUMNS), path)
        return path

    paths = _in_parallel([lambda r=r: one_run(r) for r in run_ids])
    runs = spark.read.json(paths)
    per_run = runs.select(
        (F.col("full_fraud") / F.col("full_txns_amount")).alias("fraud_share"),
        (F.col("baseline_fraud_loss") / F.col("full_txns_amount")).alias("random_loss_share"),
        (F.lit(1.0) - F.col("baseline_fraud_loss") / F.col("full_fraud")).alias("random_reduction"),
        (F.lit(1.0) - F.col("fraud_loss") / F.col("full_fraud")).alias("model_reduction"),
    )
    stats = []
    for c in ["fraud_share", "random_loss_share", "random_reduction", "model_reduction"]:
        stats += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std")]
    return per_run.agg(F.count(F.lit(1)).alias("runs"), *stats)


def forward_feature_selection(
    spark: SparkSession,
    transactions: DataFrame,
    reports: DataFrame,
    run_id: str,
    out_dir: str,
    preset: str = "v0.3",
    candidates: Sequence[str] | None = None,
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Greedy forward selection on one split: each step adds the candidate feature whose
    model most improves the prevented-loss ratio (exact baseline), and the search stops when
    no candidate improves it. Returns ``step, feature, relative_prevented_loss, features``.
    """
    run = with_events(spark, prepare_run(spark, transactions, reports, run_id, join_path(out_dir, "selection")))
    remaining = list(candidates) if candidates is not None else [
        c for c in run.train_dataset.columns if c not in ("eventId", "is_fraud_flag")
    ]
    chosen: list[str] = []
    best = float("-inf")
    steps = []
    while remaining:

        def trial(feature: str, chosen: tuple = tuple(chosen)) -> tuple[float, str]:
            label = f"select_{len(chosen) + 1}_{feature}"
            ratio = train_and_evaluate(
                spark, run, preset, capacity, draws=None, features=[*chosen, feature], label=label
            ).first()["relative_prevented_loss"]
            return (ratio if ratio is not None else float("-inf"), feature)

        trials = _in_parallel([lambda f=f: trial(f) for f in remaining])
        ratio, feature = max(trials, key=lambda t: (t[0], -remaining.index(t[1])))
        if ratio <= best:
            break
        best = ratio
        chosen.append(feature)
        remaining.remove(feature)
        steps.append((len(chosen), feature, float(ratio), list(chosen)))
    schema = "step int, feature string, relative_prevented_loss double, features array<string>"
    return spark.createDataFrame(steps, schema)


def _known_before(
    spark: SparkSession, transactions: DataFrame, reports: DataFrame, out_dir: str, cut: str | None
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Transactions before ``cut``, events since, reports known by then, and the written dictionary fitted on the first."""
    time = F.col("transactionTime")
    if cut is None:
        first_month = F.trunc(F.to_date(F.min(time)), "month")
        cut = transactions.agg(F.add_months(first_month, 12).cast("string")).first()[0]
    at = F.lit(cut).cast("timestamp_ntz")
    before, since = transactions.where(time < at), dedup_events(transactions.where(time >= at))
    if before.isEmpty() or since.isEmpty():
        raise ValueError(f"no transactions on one side of {cut}")
    dictionary_path = join_path(out_dir, "encoding_dictionary.json")
    write_encoding_json(fit_frequency_encoding(before, ["posEntryMode"]), dictionary_path)
    return before, since, reports.where(F.col("reportedTime") < at), read_encoding_json(spark, dictionary_path)


def permutation_importance(
    spark: SparkSession,
    transactions: DataFrame,
    reports: DataFrame,
    run_id: str,
    out_dir: str,
    preset: str = "v0.3",
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """How much less fraud value a trained model prevents when one feature's values are dealt out at random.

    One model is trained on one split and never fitted again; each feature in turn is permuted over all
    validation events, which are paired at random once for all features. ``importance`` is the share of the prevented value that is lost, about 0 for a useless feature.
    """
    run = prepare_run(spark, transactions, reports, run_id, join_path(out_dir, "importance"))
    model = load_model(save_model(train_gbt(run.train_dataset, preset), join_path(run.folder, f"model_{preset}")))
    events = run.validate_dataset.dropDuplicates(["eventId"])
    events = spark.read.parquet(write_parquet(events, join_path(run.folder, "events")))
    features = model_features(model)
    paired = spark.read.parquet(write_parquet(with_partners(events, features, run_id), join_path(run.folder, "paired")))

    def score(feature: str | None) -> str:
        rows = events if feature is None else partner_value(paired, feature)
        scores = predict_scores(model, rows).withColumn("feature", F.lit(feature or ""))
        return write_parquet(scores, join_path(run.folder, "permuted", feature or "none"))

    paths = [score(f) for f in [None, *features]]
    rows = evaluation_rows(spark.read.parquet(*paths), run.validate_dataset, run.validate, ["feature"])
    found = evaluate(rows, capacity, keys=["feature"]).select("feature", "prevented_fraud_loss")
    whole = found.where("feature = ''").select(F.col("prevented_fraud_loss").alias("unchanged_prevented_loss"))
    whole_loss = F.col("unchanged_prevented_loss")
    lost = F.when(whole_loss != 0, 1 - F.col("prevented_fraud_loss") / whole_loss)
    return found.where("feature <> ''").crossJoin(F.broadcast(whole)).withColumn("importance", lost)  # one row


def out_of_time_run(
    spark: SparkSession,
    transactions: DataFrame,
    reports: DataFrame,
    out_dir: str,
    cut: str | None = None,
    preset: str = "v0.3",
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Train on what was known at ``cut``, score the events since, and return their monthly ledger.

    ``cut`` is a time such as ``2022-01-01``, by default the start of the thirteenth month. Training labels are
    the reports filed before it; the ledger counts every report. Dictionary, model and predictions are written
    under ``out_dir``, and scoring reads the first two back. A side without rows, or an entry mode that training
    never saw, is an error.
    """
    before, since, known, dictionary = _known_before(spark, transactions, reports, out_dir, cut)
    write_parquet(model_dataset(before, known, dictionary, validate=False), join_path(out_dir, "dataset_train"))
    model_path = join_path(out_dir, f"model_{preset}")
    save_model(train_gbt(spark.read.parquet(join_path(out_dir, "dataset_train")), preset), model_path)

    predictions = predict_scores(load_model(model_path), model_dataset(since, None, dictionary))
    write_parquet(predictions, join_path(out_dir, "predictions"))
    scores = spark.read.parquet(join_path(out_dir, "predictions")).withColumn("modelName", F.lit(preset))
    return monthly_fraud_loss(scored_rows(since, reports, scores, preset), capacity)


def history_enriched_run(
    spark: SparkSession,
    transactions: DataFrame,
    reports: DataFrame,
    out_dir: str,
    cut: str | None = None,
    preset: str = "v0.3",
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """An out-of-time run with two models, one of which also sees account history and known frauds.

    Returns the monthly ledger of each ``feature_set``, ``base`` and ``history``. The added features of an event use
    only what was known at its time, also after ``cut``. A missing one, such as the time since the previous event of a
    new account, counts as -1. The dataset, models and predictions are written under ``out_dir``, the later events also by themselves.
    """
    before, since, known, dictionary = _known_before(spark, transactions, reports, out_dir, cut)
    history = account_history_features(transactions).join(known_fraud_features(transactions, reports), "eventId")
    added = [c for c in history.columns if c != "eventId"]
    # Both sides meet the history in one join, right where it is made, so it is neither written nor shuffled by itself.
    train = model_dataset(before, known, dictionary, validate=False).withColumn("_later", F.lit(False))
    rows = train.unionByName(model_dataset(since, None, dictionary).withColumn("_later", F.lit(True)))
    write_parquet(rows.join(history.na.fill(-1, added), "eventId"), join_path(out_dir, "dataset"))
    rows = spark.read.parquet(join_path(out_dir, "dataset"))
    write_parquet(rows.where("_later").drop("_later"), join_path(out_dir, "dataset_later"))
    datasets = {"train": rows.where("NOT _later").drop("_later"), "later": spark.read.parquet(join_path(out_dir, "dataset_later"))}
    every = training_features(datasets["train"])

    def fit_and_score(feature_set: str, features: list[str]) -> str:
        model_path = save_model(train_gbt(datasets["train"], preset, features), join_path(out_dir, f"model_{feature_set}"))
        scores = predict_scores(load_model(model_path), datasets["later"]).withColumn("modelName", F.lit(feature_set))
        return write_parquet(scores, join_path(out_dir, "predictions", feature_set))

    sets = {"base": [c for c in every if c not in added], "history": every}
    paths = [fit_and_score(n, f) for n, f in sets.items()]  # one after the other, as each keeps its training rows
    rows = scored_rows(since, reports, spark.read.parquet(*paths), None).withColumnRenamed("modelName", "feature_set")
    return monthly_fraud_loss(rows, capacity, ["feature_set"])


def tune_boosted_trees(
    spark: SparkSession,
    train: DataFrame,
    reports: DataFrame,
    out_dir: str,
    depths: Sequence[int] = (4, 6),
    rounds: Sequence[int] = (20, 100),
    folds: int = 3,
    preset: str = "v0.3",
    capacity: int = 93,
    salt: str = "folds",
) -> DataFrame:
    """Cross-validate tree depth and boosting rounds on prevented fraud value; refit and save the best setting.

    Events are dealt to folds by salted hash, and all settings share the folds. ``capacity`` is a month's reviews
    scaled to a fold's share of the data. The best model is saved under ``out_dir/model``; ties go to the smaller
    depth, then to fewer rounds. Returns one row per setting.
    """
    dictionary_path = join_path(out_dir, "encoding_dictionary.json")
    write_encoding_json(fit_frequency_encoding(train, ["posEntryMode"]), dictionary_path)
    dataset = model_dataset(train, reports, read_encoding_json(spark, dictionary_path), validate=False)
    fold = F.pmod(salted_hash("eventId", salt=salt), F.lit(folds)).cast("int")
    write_parquet(dataset.withColumn("fold", fold), join_path(out_dir, "dataset"))
    dataset = spark.read.parquet(join_path(out_dir, "dataset"))
    features = [c for c in dataset.columns if c not in ("eventId", "is_fraud_flag", "fold")]

    def fit_fold(depth: int, count: int, held_out: int) -> str:
        model = train_gbt(dataset.where(F.col("fold") != held_out), preset, features, max_depth=depth, rounds=count)
        scores = predict_scores(model, dataset.where(F.col("fold") == held_out)).dropDuplicates(["eventId"])
        labelled = scores.select(
            F.lit(depth).alias("max_depth"), F.lit(count).alias("rounds"), F.lit(held_out).alias("fold"), "eventId", "score"
        )
        return write_parquet(labelled, join_path(out_dir, "scores", f"{depth}-{count}-{held_out}"))

    settings = [(d, r) for r in sorted(rounds, reverse=True) for d in sorted(depths, reverse=True)]  # longest first
    paths = _in_parallel([lambda d=d, r=r, f=f: fit_fold(d, r, f) for d, r in settings for f in range(folds)])
    keys = ["max_depth", "rounds", "fold"]
    scored = evaluation_rows(spark.read.parquet(*paths), dataset, train, keys)
    ratio = F.col("relative_prevented_loss")
    summary = evaluate(scored, capacity, keys=keys).groupBy("max_depth", "rounds").agg(
        F.count(F.lit(1)).alias("folds"), F.avg(ratio).alias("ratio_mean"), F.stddev_pop(ratio).alias("ratio_std")
    )
    write_parquet(summary, join_path(out_dir, "summary"))
    summary = spark.read.parquet(join_path(out_dir, "summary"))
    best = summary.orderBy(F.col("ratio_mean").desc_nulls_last(), "max_depth", "rounds").first()
    model = train_gbt(dataset, preset, features, max_depth=best["max_depth"], rounds=best["rounds"])
    save_model(model, join_path(out_dir, "model"))
    is_best = (F.col("max_depth") == best["max_depth"]) & (F.col("rounds") == best["rounds"])
    return summary.withColumn("is_best", is_best.cast("int"))

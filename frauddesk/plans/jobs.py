"""Named jobs over a folder of delivered tables.

Each job takes a Spark session and the folder holding ``transactions``, ``fraud_reports``,
``model_scores`` and ``encoding_dictionary`` as Parquet, runs one analysis over the whole
tables with its usual parameters, and returns the result as a DataFrame. Jobs that write
intermediate tables or stream state do so in a fresh folder under the cluster's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frauddesk.operators import accounts, decisions, encoding, evaluation, exposure, known_fraud, labels, profiling, reporting_delay, sampling
from frauddesk.operators.distinct_sets import monthly_sets, retention
from frauddesk.operators.drift import feature_drift_report
from frauddesk.operators.features import model_dataset
from frauddesk.operators.models import load_model, predict_scores, save_model, train_gbt, train_logistic
from frauddesk.operators.weights import amount_weights, class_weights
from frauddesk.plans import runs
from frauddesk.plans.storage import join_path, new_run_folder
from frauddesk.schemas import REPORT_TYPES, TRANSACTION_COLUMNS, TRANSACTION_TYPES
from frauddesk.sources.tables import (
    cast_by_name,
    read_dictionary,
    read_reports,
    read_scores,
    read_table,
    read_transactions,
)
from frauddesk import streaming
from frauddesk.sources.sinks import read_encoding_json, write_encoding_json, write_parquet, write_summary_json

#: Run ids of the repeated-split comparisons; each is also its split's salt.
COMPARISON_RUN_IDS = [f"run-{i:02d}" for i in range(1, 11)]


def _tables(spark: SparkSession, folder: str):
    return read_transactions(spark, folder), read_reports(spark, folder)


def _scored(spark: SparkSession, folder: str, model: str | None = "trees_v2") -> DataFrame:
    txns, reports = _tables(spark, folder)
    return evaluation.scored_rows(txns, reports, read_scores(spark, folder), model)


# --- evaluation of deployed model scores -------------------------------------------------------


def monthly_review_queue(spark: SparkSession, folder: str, model: str = "trees_v2", capacity: int = 120) -> DataFrame:
    """Each month's ``capacity`` highest-scored events: the review team's work list."""
    queue = evaluation.review_queue(_scored(spark, folder, model), capacity)
    return queue.select(
        "year_month", "eventId", "score", F.col("review_rank").cast("int"), "transactionAmount", "is_fraud_flag"
    )


def monthly_fraud_loss(spark: SparkSession, folder: str, model: str = "trees_v2", capacity: int = 120) -> DataFrame:
    """Monthly ledger of value, fraud value, loss under top-K review and expected random loss."""
    return evaluation.monthly_fraud_loss(_scored(spark, folder, model), capacity)


def random_review_baseline(
    spark: SparkSession,
    folder: str,
    model: str = "trees_v2",
    capacity: int = 120,
    draws: int = 300,
    salt: str = evaluation.DRAW_SALT,
) -> DataFrame:
    """Mean fraud value lost per month over simulated random reviews of ``capacity`` rows."""
    sim = evaluation.random_review_simulation(_scored(spark, folder, model), capacity, draws, salt)
    return sim.select("year_month", "txn_count", "random_investigations_fraud_loss_sum")


def evaluate_results(
    spark: SparkSession, folder: str, model: str = "trees_v2", capacity: int = 120, out: str | None = None
) -> DataFrame:
    """One-row summary of top-K review against random review for a deployed model, written to
    ``out`` as one JSON object."""
    summary = evaluation.evaluate(_scored(spark, folder, model), capacity)
    path = write_summary_json(summary, out or new_run_folder(spark, "summary"))
    return spark.read.schema(summary.schema).json(path)


def model_scores_evaluation(spark: SparkSession, folder: str, capacity: int = 120) -> DataFrame:
    """The evaluation summary for every deployed model, each judged on what it scored."""
    return evaluation.evaluate(_scored(spark, folder, None), capacity, keys=["modelName"])


def review_precision_by_month(spark: SparkSession, folder: str, capacity: int = 120) -> DataFrame:
    """Per deployed model and month: precision, recall and value recall of top-K review."""
    return evaluation.review_precision_by_month(_scored(spark, folder, None), capacity, keys=["modelName"])


def capacity_sweep(spark: SparkSession, folder: str, model: str = "trees_v2") -> DataFrame:
    """Loss and advantage over random review as the monthly capacity grows."""
    return evaluation.capacity_sweep(_scored(spark, folder, model))


def loss_reduction_vs_random(spark: SparkSession, folder: str, model: str = "trees_v2", capacity: int = 36) -> DataFrame:
    """Mean monthly reduction of loss by top-K review relative to random review."""
    return evaluation.loss_reduction_vs_random(evaluation.ledgers(_scored(spark, folder, model), [capacity]))


def precision_recall_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and lift of every deployed model at each score threshold."""
    return evaluation.precision_recall_lift(_scored(spark, folder, None))


def amount_only_review(spark: SparkSession, folder: str, capacity: int = 10) -> DataFrame:
    """Loss left when the K largest transactions of each month are reviewed, with no model."""
    txns, reports = _tables(spark, folder)
    events = labels.dedup_events(txns.select("eventId", "transactionTime", "transactionAmount"))
    rows = evaluation.with_month_columns(labels.with_fraud_flag(events, reports)).withColumn(
        "score", F.col("transactionAmount")
    )
    return evaluation.monthly_fraud_loss(rows, capacity)


def carried_threshold_review(spark: SparkSession, folder: str, model: str = "trees_v2", capacity: int = 120) -> DataFrame:
    """Fraud prevented when arriving transactions are held against last month's score threshold."""
    return evaluation.carried_threshold_review(_scored(spark, folder, model), capacity)


def budgeted_review(spark: SparkSession, folder: str, model: str = "trees_v2", budget: int = 1440) -> DataFrame:
    """Fraud value prevented when all months share one budget of reviews and one score threshold."""
    return evaluation.budgeted_review(_scored(spark, folder, model), budget)


def expected_loss_review(spark: SparkSession, folder: str, model: str = "trees_v2", capacity: int = 120) -> DataFrame:
    """Fraud value prevented by reviewing the highest expected losses, next to review by score."""
    return decisions.expected_loss_review(_scored(spark, folder, model), read_reports(spark, folder), capacity)


def paired_model_comparison(spark: SparkSession, folder: str, capacity: int = 120) -> DataFrame:
    """Fraud value prevented by every two deployed models on what both scored, with a 90% interval."""
    accounts_of = labels.dedup_events(read_transactions(spark, folder).select("eventId", "accountNumber"))
    return decisions.paired_model_comparison(_scored(spark, folder, None).join(accounts_of, "eventId"), capacity)


def score_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and month, how many transactions the model scored."""
    return profiling.score_coverage_check(read_transactions(spark, folder), read_scores(spark, folder))


# --- random monthly review by hash (exploration) -----------------------------------------------


def _extended(spark: SparkSession, folder: str) -> DataFrame:
    txns, reports = _tables(spark, folder)
    return labels.extended_transactions(txns, reports)


def review_outcomes(spark: SparkSession, folder: str, salt: str = sampling.REVIEW_SALT, capacity: int = 280) -> DataFrame:
    """TP/FP/FN/TN of each row when a fixed number of rows a month is reviewed at random."""
    return evaluation.review_outcomes(_extended(spark, folder), salt, capacity)


def monthly_confusion_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly value, fraud value, value missed by random review, frauds, TPs and FPs."""
    return evaluation.monthly_confusion_ledger(review_outcomes(spark, folder))


def monthly_loss_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly fraud loss as a percent of value, before and after random review."""
    return evaluation.monthly_loss_fraction(monthly_confusion_ledger(spark, folder))


def review_capacity_summary(spark: SparkSession, folder: str, capacity: int = 400, share: float = 0.7) -> DataFrame:
    """Review capacity against data volume, with total loss before and after random review."""
    return evaluation.review_capacity_summary(monthly_confusion_ledger(spark, folder), capacity, share)


# --- encodings and datasets --------------------------------------------------------------------


def _training_rows(spark: SparkSession, folder: str, materialize: bool = True) -> DataFrame:
    """Training rows of the default split. With ``materialize`` they are written once to the
    shared folder and read back, so jobs that pass over them several times split only once."""
    split = sampling.hash_split(read_transactions(spark, folder))
    if not materialize:
        return sampling.split_outputs(split)[0]
    work = new_run_folder(spark, "split")
    runs.write_split(split, join_path(work, "transactions"), ["train"])
    return spark.read.parquet(join_path(work, "transactions", "split=train"))


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so later steps neither repeat its work nor guess its size."""
    return df.sparkSession.read.parquet(write_parquet(df, path))


def frequency_encoding_fit(
    spark: SparkSession, folder: str, features=("posEntryMode",), out: str | None = None
) -> DataFrame:
    """Cumulative-frequency encodings fitted on the training rows of the default split, written to
    ``out`` as JSON, feature to category to encoding."""
    fitted = encoding.fit_frequency_encoding(_training_rows(spark, folder, materialize=False), list(features))
    work = new_run_folder(spark, "dictionary")
    fitted = _written(fitted, join_path(work, "rows"))
    write_encoding_json(fitted, out or join_path(work, "dictionary.json"))
    return fitted


def frequency_encoding_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Encodings of the four stored-dictionary features fitted on the training rows in one scan,
    to refresh a stale stored dictionary."""
    return encoding.fit_frequency_encoding(
        _training_rows(spark, folder, materialize=False), ["posEntryMode", "mcc", "merchantCountry", "merchantZip"]
    )


def category_counts(spark: SparkSession, folder: str, column: str = "posEntryMode") -> DataFrame:
    """Rows per category of a transaction column, NULL shown as ``NULL``."""
    return encoding.category_counts(read_transactions(spark, folder), column)


def model_dataset_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The labelled model dataset of the training rows, encoded with their own dictionary and
    written to ``out`` as Parquet.

    The dictionary is fitted on the very rows it encodes, so it covers them by construction
    and no separate coverage pass is needed.
    """
    train = _training_rows(spark, folder)
    work = new_run_folder(spark, "dataset")
    dictionary = _written(encoding.fit_frequency_encoding(train, ["posEntryMode"]), join_path(work, "dictionary"))
    dataset = model_dataset(train, read_reports(spark, folder), dictionary, validate=False)
    return _written(dataset, out or join_path(work, "rows"))


def unlabelled_dataset(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The model dataset of all transaction rows for scoring, every flag -1, written to ``out`` as
    Parquet."""
    txns = read_transactions(spark, folder)
    work = new_run_folder(spark, "unlabelled")
    dictionary = _written(encoding.fit_frequency_encoding(txns, ["posEntryMode"]), join_path(work, "dictionary"))
    return _written(model_dataset(txns, None, dictionary, validate=False), out or join_path(work, "rows"))


def extended_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions joined to their reports with seven calendar parts."""
    return _extended(spark, folder)


def stored_encoding_apply(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows whose four categories the stored dictionary covers, encoded; the rest are held back.

    The encoded rows are written to ``out/encoded`` and the held-back rows, with the names of the
    features whose values were not found, to ``out/quarantine``.
    """
    encoded, quarantined = encoding.encode_with_quarantine(
        read_transactions(spark, folder), read_dictionary(spark, folder)
    )
    out = out or new_run_folder(spark, "encoded")
    write_parquet(quarantined, join_path(out, "quarantine"))
    return _written(encoded, join_path(out, "encoded"))


def encoding_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Categories of the transactions that the stored dictionary lacks, with row counts."""
    return encoding.coverage_check(read_transactions(spark, folder), read_dictionary(spark, folder))


def out_of_fold_encoding(spark: SparkSession, folder: str, column: str = "merchantId") -> DataFrame:
    """Each event's fraud rate of its merchant, learned from the events of other folds."""
    txns, reports = _tables(spark, folder)
    events = labels.with_fraud_flag(labels.dedup_events(txns.select("eventId", column)), reports)
    return encoding.out_of_fold_rates(events, column)


def class_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class weights of the training model dataset."""
    return class_weights(model_dataset_job(spark, folder)).select("eventId", "is_fraud_flag", "weight")


def amount_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class-times-amount weights of the training model dataset."""
    return amount_weights(model_dataset_job(spark, folder)).select(
        "eventId", "is_fraud_flag", "transactionAmount", "weight"
    )


# --- ingest, splits, samples and orders --------------------------------------------------------


def ingest_and_split(
    spark: SparkSession,
    folder: str,
    salt: str = sampling.SPLIT_SALT,
    fraction: float = 0.3,
    out: str | None = None,
) -> DataFrame:
    """Every delivered row with ``split`` = ``validate`` or ``train`` by salted hash order.

    The training and validation sets (without the ``split`` column) and the typed reports are
    written to ``out``, and the written rows are returned.
    """
    txns = cast_by_name(read_table(spark, folder, "transactions"), TRANSACTION_TYPES, keep_extra=False)
    out = out or new_run_folder(spark, "split")
    runs.ingest_and_split(spark, txns, read_table(spark, folder, "fraud_reports"), out, salt, fraction)
    return spark.read.parquet(join_path(out, "transactions")).select(*TRANSACTION_COLUMNS, "split")


def train_only_split(spark: SparkSession, folder: str, fraction: float = -1.0, out: str | None = None) -> DataFrame:
    """Every delivered row, all of them training rows; the training set and the typed reports are
    written to ``out`` and no validation set is."""
    if fraction > -0.5:
        raise ValueError(f"a training-only split needs a fraction of -0.5 or less, got {fraction}")
    out = out or new_run_folder(spark, "train-only")
    reports = read_table(spark, folder, "fraud_reports")
    train, _, _ = runs.ingest_and_split(spark, read_transactions(spark, folder), reports, out, "", fraction)
    return train.select(*TRANSACTION_COLUMNS)


def labels_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The fraud reports as a typed table, row for row, written to ``out``."""
    typed = cast_by_name(read_table(spark, folder, "fraud_reports"), REPORT_TYPES, keep_extra=False)
    return _written(typed, out or new_run_folder(spark, "reports"))


def transaction_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct event."""
    return labels.dedup_events(read_transactions(spark, folder))


def bernoulli_sample(spark: SparkSession, folder: str, p: float = 0.05, salt: str = "sample") -> DataFrame:
    """A repeatable sample of events, each kept with probability ``p``."""
    return sampling.bernoulli_sample(read_transactions(spark, folder), p, salt)


def test_flag_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with the flag of the test share by salted hash."""
    return sampling.test_flag_split(read_transactions(spark, folder))


def hash_row_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every row numbered 1..n in the split's salted-hash order."""
    return sampling.hash_row_order(read_transactions(spark, folder))


def monthly_hash_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rows numbered within each month in salted-hash order."""
    return sampling.monthly_hash_rank(read_transactions(spark, folder))


# --- data quality and profiles -----------------------------------------------------------------


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of known defects of the delivered tables, in one row."""
    return profiling.data_quality_report(*_tables(spark, folder))


def orphan_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports naming events absent from the transactions."""
    return labels.orphan_reports(*_tables(spark, folder))


def repeated_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Events reported more than once, with a summary of their reports."""
    return labels.repeated_reports(read_reports(spark, folder))


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Data size, validation share of the split and reported frauds."""
    return profiling.dataset_counts(*_tables(spark, folder))


def class_filter(spark: SparkSession, folder: str, side: str = "fraud") -> DataFrame:
    """The reported (or unreported) rows of the extended transactions."""
    return labels.class_filter(_extended(spark, folder), side)


def missingness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per transaction column."""
    return profiling.missingness_profile(read_transactions(spark, folder))


def cardinality_profile(spark: SparkSession, folder: str, column: str = "posEntryMode") -> DataFrame:
    """Rows and distinct events per category of a column."""
    return profiling.cardinality_profile(_extended(spark, folder), column)


def category_size_histogram(spark: SparkSession, folder: str, column: str = "posEntryMode") -> DataFrame:
    """Histogram of distinct events per category."""
    return profiling.category_size_histogram(profiling.cardinality_profile(_extended(spark, folder), column))


def category_risk_profile(spark: SparkSession, folder: str, column: str = "posEntryMode") -> DataFrame:
    """Distinct events per category, overall, among frauds and among non-frauds."""
    return profiling.category_risk_profile(_extended(spark, folder), column)


def periodicity_histogram(spark: SparkSession, folder: str, column: str = "txn_hour") -> DataFrame:
    """Fraud and non-fraud rows per value of a calendar part."""
    return profiling.periodicity_histogram(_extended(spark, folder), column)


def continuous_histogram(spark: SparkSession, folder: str, column: str = "transactionAmount") -> DataFrame:
    """Fraud and non-fraud rows in 99 shared equal-width bins of a numeric column."""
    return profiling.continuous_histogram(_extended(spark, folder), column)


def beta_credible_bands(spark: SparkSession, folder: str) -> DataFrame:
    """90% credible bands of each hour's share of fraud and of non-fraud rows."""
    return profiling.beta_credible_bands(periodicity_histogram(spark, folder))


def category_credible_bands(spark: SparkSession, folder: str, column: str = "posEntryMode") -> DataFrame:
    """90% credible bands of each category's share of fraud and of non-fraud events."""
    return profiling.beta_credible_bands(category_risk_profile(spark, folder, column))


def feature_drift(spark: SparkSession, folder: str, baseline_months: int = 12) -> DataFrame:
    """Distance of each feature's monthly distribution from the first months'."""
    return feature_drift_report(read_transactions(spark, folder), baseline_months)


def label_coverage(spark: SparkSession, folder: str, p: float = 0.1, salt: str = "label-coverage") -> DataFrame:
    """Percent of a sample of transactions that carry a report."""
    return profiling.label_coverage(*_tables(spark, folder), p, salt)


def report_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Boundaries crossed from each reported transaction to its report."""
    return profiling.report_lag(_extended(spark, folder))


def invalid_lag_count(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows, and those dated before their transaction."""
    return profiling.invalid_lag_count(report_lag(spark, folder))


def report_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of days from transaction to report."""
    return profiling.report_lag_histogram(*_tables(spark, folder))


def top_categories(spark: SparkSession, folder: str, column: str = "merchantId", n: int = 10) -> DataFrame:
    """The ``n`` busiest values of a column."""
    return profiling.top_categories(read_transactions(spark, folder), column, n)


def approx_cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, approximate distinct events, accounts and merchants."""
    return profiling.approx_cardinality_profile(read_transactions(spark, folder))


def stored_distinct_sets(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Distinct, returning and trailing accounts and merchants of each month, from stored monthly sets."""
    stored = new_run_folder(spark, "monthly-sets")
    monthly_sets(read_transactions(spark, folder)).write.parquet(stored)
    return retention(spark.read.parquet(stored), months)


def amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount quantiles of fraud and non-fraud events."""
    return profiling.amount_quantiles(*_tables(spark, folder))


# --- card accounts -----------------------------------------------------------------------------


def account_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's recent activity of its card account, as features against bursts of spending."""
    return accounts.account_history_features(read_transactions(spark, folder))


def account_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Bursts of each card account's transactions, with their frauds."""
    return accounts.account_sessions(*_tables(spark, folder), gap_minutes)


def account_block_savings(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """Fraud prevented and genuine spending stopped by blocking accounts after each report."""
    return accounts.account_block_savings(*_tables(spark, folder), days)


def compromise_point_search(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Merchants that defrauded accounts used before their first fraud."""
    return accounts.compromise_points(*_tables(spark, folder), days)


def account_risk_propagation(spark: SparkSession, folder: str, restart: float = 0.15) -> DataFrame:
    """Accounts exposed to fraud through merchants that they share with defrauded ones."""
    return exposure.account_risk_propagation(*_tables(spark, folder), restart)


# --- what was known when --------------------------------------------------------------------------


def known_fraud_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's merchant, category and account with their earlier events and frauds known by then."""
    return known_fraud.known_fraud_features(*_tables(spark, folder))


def review_case_files(spark: SparkSession, folder: str, model: str = "trees_v2", capacity: int = 120, days: int = 30) -> DataFrame:
    """The monthly review list with what an investigator needs to decide each case."""
    queue = monthly_review_queue(spark, folder, model, capacity)
    return known_fraud.review_case_files(*_tables(spark, folder), queue, days)


def unreported_fraud_estimate(spark: SparkSession, folder: str, cut: str | None = None) -> DataFrame:
    """Frauds of each month, with those whose reports are still to come."""
    return reporting_delay.unreported_fraud_estimate(*_tables(spark, folder), cut)


# --- models ------------------------------------------------------------------------------------


def _prepared(spark: SparkSession, folder: str, label: str, run_id: str = sampling.SPLIT_SALT) -> runs.PreparedRun:
    txns, reports = _tables(spark, folder)
    return runs.prepare_run(spark, txns, reports, run_id, new_run_folder(spark, label))


def _train_preset(spark: SparkSession, folder: str, preset: str) -> DataFrame:
    run = _prepared(spark, folder, f"train-{preset}")
    model_path = join_path(run.folder, f"model_{preset}")
    save_model(train_gbt(run.train_dataset, preset), model_path)
    return predict_scores(load_model(model_path), run.validate_dataset)


def train_gbt_sanity(spark: SparkSession, folder: str) -> DataFrame:
    """Validation scores of the two-round sanity preset v0.0."""
    return _train_preset(spark, folder, "v0.0")


def train_gbt_default(spark: SparkSession, folder: str) -> DataFrame:
    """Validation scores of the unweighted preset v0.1."""
    return _train_preset(spark, folder, "v0.1")


def train_gbt_class_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Validation scores of the class-weighted preset v0.2."""
    return _train_preset(spark, folder, "v0.2")


def train_gbt_amount_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Validation scores of the amount-weighted preset v0.3."""
    return _train_preset(spark, folder, "v0.3")


LOGISTIC_FEATURES = [
    "txn_month",
    "txn_day_of_week",
    "txn_hour",
    "txn_minute",
    "txn_second",
    "mcc",
    "posEntryMode",
    "transactionAmount",
    "availableCash",
]


def train_logistic_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the test rows by a plain logistic regression fitted on all others.

    The rows are pairs of a transaction row and a report, and each is a test row or not by itself.
    """
    txns, reports = _tables(spark, folder)
    work = new_run_folder(spark, "logistic")
    rows = labels.extended_transactions(txns, reports).select("eventId", *LOGISTIC_FEATURES, "reportedTime")
    rows = _written(rows, join_path(work, "rows"))
    categories = ["mcc", "posEntryMode"]
    dictionary = _written(encoding.fit_frequency_encoding(rows, categories), join_path(work, "dictionary"))
    encoded = encoding.apply_frequency_encoding(sampling.with_test_flag(rows), dictionary, categories)
    encoded = encoded.withColumn("label", F.col("reportedTime").isNotNull().cast("int"))
    model = train_logistic(encoded.where("is_test_flag = 0"), LOGISTIC_FEATURES, "label")
    return predict_scores(model, encoded.where("is_test_flag = 1"))


def predict_scores_job(
    spark: SparkSession,
    folder: str,
    preset: str = "v0.3",
    model_path: str | None = None,
    dictionary_path: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Scores from a saved model, written to ``out`` as Parquet.

    With ``model_path`` and ``dictionary_path``, a model and the JSON dictionary it was trained with, every
    transaction row of ``folder`` is scored. Without them ``preset`` is trained and saved first, and scores
    the validation rows.
    """
    if (model_path is None) != (dictionary_path is None):
        raise ValueError("a saved model needs the dictionary it was trained with, and the other way round")
    if model_path:
        dataset = model_dataset(read_transactions(spark, folder), None, read_encoding_json(spark, dictionary_path))
    else:
        run = _prepared(spark, folder, "predict")
        model_path = save_model(train_gbt(run.train_dataset, preset), join_path(run.folder, f"model_{preset}"))
        dataset = run.validate_dataset
    return _written(predict_scores(load_model(model_path), dataset), out or new_run_folder(spark, "predictions"))


def end_to_end_run(spark: SparkSession, folder: str, run_id: str = "run-01", preset: str = "v0.3") -> DataFrame:
    """The whole job for one run id, from split to summary."""
    txns, reports = _tables(spark, folder)
    return runs.end_to_end_run(spark, txns, reports, run_id, new_run_folder(spark, "run"), preset)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The four presets compared over ten repeated splits."""
    txns, reports = _tables(spark, folder)
    return runs.model_comparison(spark, txns, reports, COMPARISON_RUN_IDS, new_run_folder(spark, "comparison"))


def final_loss_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud share and loss reductions over repeated v0.3 runs."""
    txns, reports = _tables(spark, folder)
    return runs.final_loss_metrics(spark, txns, reports, COMPARISON_RUN_IDS, new_run_folder(spark, "loss-metrics"))


def forward_feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy forward selection of model features on one split."""
    txns, reports = _tables(spark, folder)
    return runs.forward_feature_selection(spark, txns, reports, "run-01", new_run_folder(spark, "selection"))


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Prevented fraud value lost when each feature of the trained model is shuffled."""
    return runs.permutation_importance(spark, *_tables(spark, folder), "run-01", new_run_folder(spark, "importance"))


def out_of_time_run(spark: SparkSession, folder: str, cut: str | None = None) -> DataFrame:
    """Monthly ledger of later months, scored by a model trained on the first twelve."""
    return runs.out_of_time_run(spark, *_tables(spark, folder), new_run_folder(spark, "out-of-time"), cut)


def history_enriched_run(spark: SparkSession, folder: str, cut: str | None = None) -> DataFrame:
    """Monthly ledgers of later months for a model with and one without account history and known frauds."""
    return runs.history_enriched_run(spark, *_tables(spark, folder), new_run_folder(spark, "enriched"), cut)


def tune_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated search of tree depth and boosting rounds on the training rows."""
    train = _training_rows(spark, folder)
    return runs.tune_boosted_trees(spark, train, read_reports(spark, folder), new_run_folder(spark, "tuning"))


# --- streams -----------------------------------------------------------------------------------


def _delivery(folder: str, name: str) -> streaming.Delivery:
    return streaming.Delivery(folder, f"{name}.parquet")


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered transactions read as a stream into a table with one row per event."""
    work = new_run_folder(spark, "ingest")
    streaming.ingest_stream(spark, _delivery(folder, "transactions"), join_path(work, "table"), join_path(work, "checkpoint"))
    return streaming.read_ingested(spark, join_path(work, "table"))


def stream_scoring(spark: SparkSession, folder: str, preset: str = "v0.1") -> DataFrame:
    """Every delivered event scored once by a freshly trained and saved preset model."""
    run = _prepared(spark, folder, "stream-scoring")
    model_path = join_path(run.folder, f"model_{preset}")
    save_model(train_gbt(run.train_dataset, preset), model_path)
    out = join_path(run.folder, "stream")
    streaming.scoring_stream(
        spark, _delivery(folder, "transactions"), model_path, run.dictionary, out, join_path(out, "checkpoint")
    )
    return streaming.read_stream_scores(spark, out)


def stream_monthly_review_queue(spark: SparkSession, folder: str, model: str = "trees_v2", capacity: int = 120) -> DataFrame:
    """Each month's review queue kept current while transactions stream in."""
    work = new_run_folder(spark, "queue")
    streaming.review_queue_stream(
        spark,
        _delivery(folder, "transactions"),
        read_scores(spark, folder),
        read_reports(spark, folder),
        join_path(work, "state"),
        join_path(work, "checkpoint"),
        model,
        capacity,
    )
    return streaming.read_review_queue(spark, join_path(work, "state"))


def stream_fraud_ledger(spark: SparkSession, folder: str, capacity: int = 10) -> DataFrame:
    """The monthly amount-review ledger kept current as transactions and reports stream in."""
    work = new_run_folder(spark, "ledger")
    streaming.fraud_ledger_stream(
        spark,
        _delivery(folder, "transactions"),
        _delivery(folder, "fraud_reports"),
        join_path(work, "state"),
        join_path(work, "checkpoint"),
        capacity,
    )
    return streaming.read_fraud_ledger(spark, join_path(work, "state"), capacity)


def label_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """A labelled table keyed by event, built by merging the reports before the transactions."""
    store = streaming.LabelStore(spark, new_run_folder(spark, "labels"))
    txns, reports = _tables(spark, folder)
    store.merge(reports=reports)
    store.merge(transactions=txns)
    return store.table()

"""Profiles of transactions and reports: missing values, category sizes and risk, calendar
and amount histograms with credible bands, report lags, data quality and approximate
distinct counts and quantiles.

Every profile is a grouped or global aggregate with partial aggregation before the shuffle.
Constants that every row needs (a least or greatest value) are one-row aggregates read back as
literals; histogram bins are generated from the bin count, never from the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frauddesk.functions.beta import beta_quantile
from frauddesk.functions.calendar import (
    boundary_days,
    boundary_hours,
    boundary_minutes,
    boundary_months,
    year_month,
)
from frauddesk.operators.labels import dedup_events, with_fraud_flag
from frauddesk.operators.sampling import bernoulli_sample, split_counts
from frauddesk.schemas import DOCUMENTED_ENTRY_MODES


def _text(column: str) -> Column:
    return F.col(column).cast("string")


def missingness_profile(df: DataFrame) -> DataFrame:
    """Rows, NULLs and percent NULL for every column, in one scan.

    Only NULL is missing: ``'0'``, empty text and white space are values.
    """
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_m{i}") for i, c in enumerate(df.columns)],
    )
    long = row.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count"))
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("_c"),
    )
    return long.select(
        F.col("_c.column_name").alias("column_name"),
        F.col("_rows").alias("row_count"),
        F.col("_c.missing_count").alias("missing_count"),
        F.when(F.col("_rows") > 0, F.lit(100.0) * F.col("_c.missing_count") / F.col("_rows")).alias(
            "missing_percent"
        ),
    )


def cardinality_profile(extended: DataFrame, column: str = "posEntryMode") -> DataFrame:
    """Per value of ``column`` (NULL is its own group): rows and distinct events."""
    return extended.groupBy(_text(column).alias("category")).agg(
        F.count(F.lit(1)).alias("per_cat_count"),
        F.countDistinct("eventId").alias("distinct_per_cat_count"),
    )


def category_risk_profile(extended: DataFrame, column: str = "posEntryMode") -> DataFrame:
    """Per value of ``column``: distinct events overall, with an unreported row, and with a
    reported row."""
    reported = F.col("reportedTime").isNotNull()
    events = extended.groupBy(_text(column).alias("category"), "eventId").agg(
        F.max(reported).alias("_reported"), F.max(~reported).alias("_unreported")
    )
    known = F.col("eventId").isNotNull()
    return events.groupBy("category").agg(
        F.count_if(known).alias("distinct_per_cat_count"),
        F.count_if(known & F.col("_unreported")).alias("non_target_count"),
        F.count_if(known & F.col("_reported")).alias("target_count"),
    )


def _equal_width_bin(value: Column, lo: float, hi: float, bins: int, edge) -> Column:
    """Bin index of ``value`` among ``bins`` equal-width bins from ``lo`` to ``hi``.

    The first guess from division is corrected against the exact edges, so a value on an edge
    always lands in the bin that starts there; the last bin is closed.
    """
    if hi == lo:
        return F.lit(0)
    guess = F.floor((value - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    fixed = (
        F.when((guess > 0) & (value < edge(guess)), guess - 1)
        .when((guess < bins - 1) & (value >= edge(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    return fixed


def category_size_histogram(profile: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram, in ``bins`` equal-width bins, of the distinct-event counts of a profile."""
    stats = profile.agg(
        F.min("distinct_per_cat_count").alias("lo"), F.max("distinct_per_cat_count").alias("hi")
    ).first()
    lo = float(stats["lo"] or 0)
    hi = float(stats["hi"] or 0)
    width = (hi - lo) / bins

    def edge(i: Column) -> Column:
        return F.lit(lo) + i.cast("double") * F.lit(width)

    value = F.col("distinct_per_cat_count").cast("double")
    counts = profile.groupBy(_equal_width_bin(value, lo, hi, bins, edge).alias("bin")).agg(
        F.count(F.lit(1)).alias("category_count")
    )
    grid = profile.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        edge(F.col("bin")).alias("bin_low"),
        edge(F.col("bin") + 1).alias("bin_high"),
        F.coalesce(F.col("category_count"), F.lit(0)).cast("long").alias("category_count"),
    )


def periodicity_histogram(extended: DataFrame, column: str = "txn_hour") -> DataFrame:
    """Rows per integer value 0..max of a calendar part, unreported and reported, with empty
    values kept as zero."""
    reported = F.col("reportedTime").isNotNull()
    counts = extended.groupBy(F.col(column).cast("int").alias("bin")).agg(
        F.count(F.when(~reported, 1)).alias("non_target_count"),
        F.count(F.when(reported, 1)).alias("target_count"),
    )
    grid = extended.agg(F.max(F.col(column).cast("int")).alias("_mx")).select(
        F.explode(F.sequence(F.lit(0), F.col("_mx"))).alias("bin")
    )
    return grid.join(counts, "bin", "left").select(
        "bin",
        F.coalesce(F.col("non_target_count"), F.lit(0)).alias("non_target_count"),
        F.coalesce(F.col("target_count"), F.lit(0)).alias("target_count"),
    )


def continuous_histogram(
    extended: DataFrame, column: str = "transactionAmount", bins: int = 99, pad: float = 1e-6
) -> DataFrame:
    """Unreported and reported rows in ``bins`` shared equal-width bins over the padded range
    of a numeric column; NULL values are not counted and empty bins are zero."""
    stats = extended.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    spark = extended.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if stats["lo"] is None:
        return grid.select(
            "bin",
            F.lit(None).cast("double").alias("midpoint"),
            F.lit(0).cast("long").alias("non_target_count"),
            F.lit(0).cast("long").alias("target_count"),
        )
    lo = float(stats["lo"]) - pad
    hi = float(stats["hi"]) + pad

    def edge(i: Column) -> Column:
        return F.lit(lo) + i.cast("double") * F.lit(hi - lo) / F.lit(float(bins))

    value = F.col(column).cast("double")
    reported = F.col("reportedTime").isNotNull()
    counts = (
        extended.where(value.isNotNull())
        .groupBy(_equal_width_bin(value, lo, hi, bins, edge).alias("bin"))
        .agg(
            F.count(F.when(~reported, 1)).alias("non_target_count"),
            F.count(F.when(reported, 1)).alias("target_count"),
        )
    )
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        ((edge(F.col("bin")) + edge(F.col("bin") + 1)) / 2).alias("midpoint"),
        F.coalesce(F.col("non_target_count"), F.lit(0)).cast("long").alias("non_target_count"),
        F.coalesce(F.col("target_count"), F.lit(0)).cast("long").alias("target_count"),
    )


def beta_credible_bands(histogram: DataFrame, low_q: float = 0.05, high_q: float = 0.95) -> DataFrame:
    """For each bin and class, the ``low_q`` and ``high_q`` quantiles of Beta(k + 1, n - k + 1),
    with k the bin's count and n the class total: a credible band for the bin's share.

    ``histogram`` may also be a :func:`category_risk_profile`; its ``category`` then stands for the bin.
    """
    name = "bin" if "bin" in histogram.columns else "category"
    long = histogram.select(
        name,
        F.explode(
            F.array(
                F.struct(F.lit("non_target").alias("class"), F.col("non_target_count").cast("long").alias("k")),
                F.struct(F.lit("target").alias("class"), F.col("target_count").cast("long").alias("k")),
            )
        ).alias("_c"),
    ).select(name, "_c.class", "_c.k")
    totals = long.groupBy("class").agg(F.sum("k").alias("n"))
    joined = long.join(F.broadcast(totals), "class")
    a = F.col("k") + 1
    b = F.col("n") - F.col("k") + 1
    return joined.select(
        name,
        "class",
        "k",
        "n",
        beta_quantile(low_q, a, b).alias("low"),
        beta_quantile(high_q, a, b).alias("high"),
    )


def label_coverage(transactions: DataFrame, reports: DataFrame, p: float = 0.1, salt: str = "label-coverage") -> DataFrame:
    """Percent of sampled transaction rows that carry a fraud report."""
    sample = with_fraud_flag(bernoulli_sample(transactions, p, salt), reports)
    agg = sample.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.coalesce(F.sum("is_fraud_flag"), F.lit(0)).cast("long").alias("reported_rows"),
    )
    return agg.select(
        "sampled_rows",
        "reported_rows",
        F.when(F.col("sampled_rows") > 0, F.lit(100.0) * F.col("reported_rows") / F.col("sampled_rows")).alias(
            "coverage_percent"
        ),
    )


def report_lag(extended: DataFrame) -> DataFrame:
    """For each reported row: month, day, hour and minute boundaries from transaction to
    report, and hour boundaries from the earliest transaction of any row."""
    first = extended.agg(F.min("transactionTime").cast("string").alias("t0")).first()["t0"]
    t0 = F.lit(first).cast("timestamp_ntz")
    t, r = F.col("transactionTime"), F.col("reportedTime")
    return extended.where(r.isNotNull()).select(
        "eventId",
        "transactionTime",
        "reportedTime",
        boundary_hours(t0, t).alias("hours_since_min"),
        boundary_months(t, r).alias("difference_months"),
        boundary_days(t, r).alias("difference_days"),
        boundary_hours(t, r).alias("difference_hours"),
        boundary_minutes(t, r).alias("difference_minutes"),
    )


def invalid_lag_count(lags: DataFrame) -> DataFrame:
    """Report rows, and those dated before their transaction (negative hour lag)."""
    return lags.agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count(F.when(F.col("difference_hours") < 0, 1)).alias("invalid_rows"),
    )


def report_lag_histogram(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Report rows and events per day lag from transaction date to report date, with the
    cumulative share of report rows."""
    events = dedup_events(transactions.select("eventId", "transactionTime"))
    lagged = reports.join(events, "eventId").select(
        "eventId", boundary_days("transactionTime", "reportedTime").cast("int").alias("lag_days")
    )
    per_lag = lagged.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("report_rows"), F.countDistinct("eventId").alias("events")
    )
    upto = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return per_lag.select(
        "lag_days",
        "report_rows",
        "events",
        (F.sum("report_rows").over(upto) / F.sum("report_rows").over(everything)).alias("cumulative_share"),
    )


def top_categories(df: DataFrame, column: str = "merchantId", n: int = 10) -> DataFrame:
    """The ``n`` most frequent values of ``column`` with their row counts, ranked 1..n.

    Ties go to the smaller value, NULL last. Spark keeps only the top ``n`` of each task
    before merging.
    """
    counts = df.groupBy(_text(column).alias("category")).agg(F.count(F.lit(1)).alias("row_count"))
    order = [F.col("row_count").desc(), F.col("category").asc_nulls_last()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "category", "row_count"
    )


def approx_cardinality_profile(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact rows and approximate distinct events, accounts and merchants."""
    return transactions.groupBy(year_month("transactionTime").alias("year_month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("eventId", rsd).alias("approx_events"),
        F.approx_count_distinct("accountNumber", rsd).alias("approx_accounts"),
        F.approx_count_distinct("merchantId", rsd).alias("approx_merchants"),
    )


DEFAULT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def amount_quantiles(
    transactions: DataFrame,
    reports: DataFrame,
    quantiles: Sequence[float] = DEFAULT_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of event amounts for frauds and non-frauds (events once each)."""
    events = with_fraud_flag(dedup_events(transactions.select("eventId", "transactionAmount")), reports)
    qs = [float(q) for q in quantiles]
    per_class = events.groupBy("is_fraud_flag").agg(
        F.percentile_approx("transactionAmount", qs, accuracy).alias("_amounts")
    )
    zipped = per_class.select(
        "is_fraud_flag",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_amounts").alias("amount"))).alias("_z"),
    )
    return zipped.select(
        "is_fraud_flag", F.col("_z.quantile").alias("quantile"), F.col("_z.amount").alias("amount")
    )


def dataset_counts(transactions: DataFrame, reports: DataFrame, fraction: float = 0.3) -> DataFrame:
    """Rows, rows the split sends to validation, their share, and reported rows and events."""
    if not (fraction <= -0.5 or 0.0 < fraction < 1.0):
        raise ValueError(f"validation fraction must lie in (0, 1) or be <= -0.5, got {fraction}")
    flagged = with_fraud_flag(transactions.select("eventId"), reports)
    agg = flagged.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("is_fraud_flag"), F.lit(0)).cast("long").alias("fraud_rows"),
        F.countDistinct(F.when(F.col("is_fraud_flag") == 1, F.col("eventId"))).alias("fraud_events"),
    )
    n = F.col("row_count")
    validation = F.floor(n.cast("double") * F.lit(float(fraction))).cast("long") if fraction > 0 else F.lit(0).cast("long")
    return agg.select(
        "row_count",
        validation.alias("validation_rows"),
        F.when(n > 0, validation / n).alias("validation_share"),
        "fraud_rows",
        "fraud_events",
    )


def data_quality_report(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Counts of the known defects of delivered transactions and reports, in one row.

    Transaction rows and report rows (each report already matched to its event) are stacked
    into one table and counted in a single aggregation.
    """
    zip_code = F.col("merchantZip")
    mode = F.col("posEntryMode")
    amount = F.col("transactionAmount")
    is_txn = F.col("_kind") == "t"
    is_report = F.col("_kind") == "r"
    txn_rows = transactions.select(
        F.lit("t").alias("_kind"),
        "eventId",
        zip_code.alias("_zip"),
        mode.alias("_mode"),
        amount.alias("_amount"),
        F.lit(None).cast("boolean").alias("_orphan"),
        F.lit(None).cast("boolean").alias("_early"),
    )
    events = dedup_events(transactions.select("eventId", "transactionTime")).withColumn("_known", F.lit(True))
    report_rows = reports.join(events, "eventId", "left").select(
        F.lit("r").alias("_kind"),
        F.lit(None).cast("string").alias("eventId"),
        F.lit(None).cast("string").alias("_zip"),
        F.lit(None).cast("string").alias("_mode"),
        F.lit(None).cast("double").alias("_amount"),
        F.col("_known").isNull().alias("_orphan"),
        (F.col("reportedTime") < F.col("transactionTime")).alias("_early"),
    )
    stacked = txn_rows.unionByName(report_rows)
    z, m, a = F.col("_zip"), F.col("_mode"), F.col("_amount")
    row = stacked.agg(
        F.count(F.when(is_txn, 1)).alias("row_count"),
        F.countDistinct(F.when(is_txn, F.col("eventId"))).alias("distinct_events"),
        F.count(F.when(is_txn & z.isNull(), 1)).alias("null_zip_rows"),
        F.count(F.when(is_txn & (z == "0"), 1)).alias("zero_zip_rows"),
        F.count(F.when(is_txn & (m.isNull() | ~m.isin(*DOCUMENTED_ENTRY_MODES)), 1)).alias("undocumented_entry_rows"),
        F.count(F.when(is_txn & (a < 0), 1)).alias("negative_amount_rows"),
        F.count(F.when(is_txn & (a == 0), 1)).alias("zero_amount_rows"),
        F.count(F.when(is_report, 1)).alias("report_rows"),
        F.count(F.when(is_report & F.col("_orphan"), 1)).alias("orphan_report_rows"),
        F.count(F.when(is_report & F.col("_early"), 1)).alias("early_report_rows"),
    )
    return row.select(
        "row_count",
        "distinct_events",
        (F.col("row_count") - F.col("distinct_events")).alias("repeat_rows"),
        "null_zip_rows",
        "zero_zip_rows",
        "undocumented_entry_rows",
        "negative_amount_rows",
        "zero_amount_rows",
        "report_rows",
        "orphan_report_rows",
        "early_report_rows",
    )


def score_coverage_check(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per model and month with transactions: events, events the model scored, and coverage.

    Model names are few; each month's events are paired with every model so that months a
    model never scored show zero.
    """
    events = dedup_events(transactions.select("eventId", "transactionTime")).select(
        "eventId", year_month("transactionTime").alias("year_month")
    )
    per_month = events.groupBy("year_month").agg(F.count(F.lit(1)).alias("txn_events"))
    scored = (
        scores.select("modelName", "eventId")
        .repartition("eventId")  # a file of scores holds far more rows than one task should tell apart
        .dropDuplicates(["modelName", "eventId"])
        .join(events, "eventId")
        .groupBy("modelName", "year_month")
        .agg(F.count(F.lit(1)).alias("scored_events"))
    )
    grid = per_month.crossJoin(scores.select("modelName").distinct())
    joined = grid.join(scored, ["modelName", "year_month"], "left")
    scored_events = F.coalesce(F.col("scored_events"), F.lit(0)).cast("long")
    return joined.select(
        "modelName",
        "year_month",
        "txn_events",
        scored_events.alias("scored_events"),
        (scored_events / F.col("txn_events")).alias("coverage"),
    )


__all__ = [
    "amount_quantiles",
    "approx_cardinality_profile",
    "beta_credible_bands",
    "cardinality_profile",
    "category_risk_profile",
    "category_size_histogram",
    "continuous_histogram",
    "data_quality_report",
    "dataset_counts",
    "invalid_lag_count",
    "label_coverage",
    "missingness_profile",
    "periodicity_histogram",
    "report_lag",
    "report_lag_histogram",
    "score_coverage_check",
    "split_counts",
    "top_categories",
]

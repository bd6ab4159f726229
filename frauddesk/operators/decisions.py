"""Decide by expected loss instead of score, and compare two models with an interval.

Both work on scored rows as :func:`frauddesk.operators.evaluation.scored_rows` gives them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frauddesk.functions.calendar import month_index
from frauddesk.functions.money import cents, from_cents
from frauddesk.operators.evaluation import first_per_month, monthly_fraud_loss
from frauddesk.operators.known_fraud import first_reports

#: Chance that an account comes at most 0, 1, 2, ... times in a redraw of all accounts, for large numbers of them.
_TIMES = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 18)]))


def fraud_probabilities(history: DataFrame, scores: DataFrame) -> DataFrame:
    """Add ``p`` to ``scores``: the never-falling function of score closest to the fraud rates in ``history``.

    ``history`` has score, rows and frauds. Between neighbouring scores of it, p is linear.
    """
    rates = history.select("score", (F.col("frauds") / F.col("rows")).alias("rate"), F.col("rows").cast("double").alias("rows"))
    fit = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="rows", predictionCol="p").fit(rates)
    return fit.transform(scores)


def expected_loss_review(rows: DataFrame, reports: DataFrame, capacity: int = 120) -> DataFrame:
    """Per month but the first, the fraud value prevented by reviewing the ``capacity`` highest expected losses.

    The expected loss of a transaction is its amount times its chance of fraud, learned from the months before with
    the reports filed by then. Earlier months are counted once by score, so a month's fit reads one row a score.
    """
    report_month = month_index("first_reported_time")
    rows = rows.join(first_reports(reports), "eventId", "left").withColumn("_known_month", report_month)
    rows = rows.drop("first_reported_time").checkpoint()  # every month reads it again
    counts = rows.groupBy("score", "_month_index", "_known_month").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    months = [r[0] for r in counts.select("_month_index").distinct().orderBy("_month_index").collect()]  # one row a month
    judged = []
    for month in months[1:]:
        known = F.coalesce(F.col("_known_month") < month, F.lit(False))
        history = counts.where(F.col("_month_index") < month).groupBy("score").agg(
            F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("frauds")
        )
        judged.append(fraud_probabilities(history, rows.where(F.col("_month_index") == month)))
    if not judged:
        judged = [rows.where("false").withColumn("p", F.lit(0.0))]
    loss = F.round(F.col("p") * F.col("transactionAmount"), 6)
    judged = reduce(DataFrame.unionByName, judged).withColumn("_expected", loss)
    order = [F.col("_expected").desc(), F.col("score").desc(), F.col("eventId")]
    value = F.col("is_fraud_flag") * cents("transactionAmount")
    reviewed = first_per_month(judged, order, capacity).groupBy("year_month").agg(
        from_cents(F.sum(value)).alias("prevented_sum"), F.sum("_expected").alias("expected_sum")
    )
    ledger = monthly_fraud_loss(rows.where(F.col("_month_index") > months[0] if months else F.lit(False)), capacity)
    return ledger.join(reviewed, "year_month", "left").select(
        "year_month",
        "full_fraud_sum",
        F.coalesce("prevented_sum", F.lit(0.0)).alias("prevented_sum"),
        F.coalesce("expected_sum", F.lit(0.0)).alias("expected_sum"),
        F.round(F.col("full_fraud_sum") - F.col("fraud_loss_sum"), 2).alias("score_prevented_sum"),
    )


def redraw_counts(accounts: np.ndarray, redraws: int, seed: int) -> np.ndarray:
    """How often each account comes in each redraw: one row an account, the same wherever it is computed."""
    key = accounts.astype(np.uint64)[:, None] + np.arange(redraws, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        key = (key ^ (key >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((key ^ (key >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    return np.searchsorted(_TIMES, uniform, side="right")


def redrawn_reviews(ranked: DataFrame, keys: list[str], capacity: int, depth: int, redraws: int, seed: int) -> DataFrame:
    """Prevented value, in cents, of each month's review in every redraw of the accounts.

    ``ranked`` has the first ``depth`` rows of each month in ``review_rank``, with ``_account`` and ``_cents``, the value
    prevented by reviewing it. Where a redraw leaves so many of them out that the team could review more, and the
    month has further rows, ``complete`` is false.
    """

    def review(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("review_rank")
        accounts, own = np.unique(group["_account"].to_numpy(), return_inverse=True)
        value, complete, prevented = group["_cents"].to_numpy(float), True, []
        counts = redraw_counts(accounts, redraws, seed)
        width = max(1, (1 << 22) // len(group))  # redraws handled at once
        for first in range(0, redraws, width):
            times = counts[own, first : first + width]
            total = np.cumsum(times, axis=0)
            complete &= bool((total[-1] >= capacity).all())
            prevented.append(value @ np.clip(capacity - total + times, 0, times))
        found = group[[*keys, "year_month"]].head(1).assign(complete=complete or len(group) < depth)
        found["prevented"] = [np.concatenate(prevented)]
        return found

    schema = ", ".join(f"{k} string" for k in [*keys, "year_month"])
    return ranked.groupBy(*keys, "year_month").applyInPandas(review, f"{schema}, complete boolean, prevented array<double>")


def paired_model_comparison(rows: DataFrame, capacity: int = 120, redraws: int = 1000, seed: int = 42) -> DataFrame:
    """For every two models, the fraud value that monthly review by each prevents on the transactions both scored.

    ``rows`` also has accountNumber. The 90% interval of the difference comes from redrawing accounts with all their
    transactions: how often an account comes follows the Poisson law that redraws of many accounts have, from a
    hash, so no redraw is ever stored. Only the top of each month is redrawn, and more of it where a redraw needs more.
    """
    scores = F.array_sort(F.collect_list(F.struct("modelName", "score")))
    events = rows.groupBy("eventId", "year_month", "accountNumber", "transactionAmount", "is_fraud_flag").agg(scores.alias("_scores"))
    pair = lambda a, b: F.struct(a["modelName"].alias("model_a"), b["modelName"].alias("model_b"), a["score"].alias("a"), b["score"].alias("b"))
    pairs = F.flatten(F.transform("_scores", lambda a: F.transform(F.filter("_scores", lambda b: b["modelName"] > a["modelName"]), lambda b: pair(a, b))))
    value = (F.col("is_fraud_flag") * cents("transactionAmount")).alias("_cents")
    common = events.select("eventId", "year_month", F.xxhash64("accountNumber").alias("_account"), value, F.inline(pairs))
    models = ["model_a", "model_b"]
    totals = common.groupBy(*models).agg(F.count(F.lit(1)).alias("common_events"), F.sum("_cents").alias("_full"))
    keys = [*models, "side"]
    sided = common.unpivot([*models, "eventId", "year_month", "_account", "_cents"], ["a", "b"], "side", "score").checkpoint()
    order = [F.col("score").desc(), F.col("eventId")]
    prevented = first_per_month(sided, order, capacity, keys).groupBy(*models).pivot("side", ["a", "b"]).agg(F.sum("_cents"))

    left, depth, parts = sided, 4 * capacity + 100, []
    while True:
        found = redrawn_reviews(first_per_month(left, order, depth, keys), keys, capacity, depth, redraws, seed).checkpoint()
        parts.append(found.where("complete"))
        left, depth = left.join(found.where("NOT complete"), [*keys, "year_month"], "left_semi"), depth * 4
        if left.isEmpty():
            break
    redrawn = reduce(DataFrame.unionByName, parts).select(*keys, F.posexplode("prevented").alias("redraw", "_cents"))
    signed = F.when(F.col("side") == "b", F.col("_cents")).otherwise(-F.col("_cents"))
    differences = redrawn.groupBy(*models, "redraw").agg(F.sum(signed).alias("_d"))
    interval = differences.groupBy(*models).agg(F.percentile("_d", F.lit(0.05)).alias("_low"), F.percentile("_d", F.lit(0.95)).alias("_high"))
    a, b = F.coalesce("a", F.lit(0)), F.coalesce("b", F.lit(0))
    return totals.join(prevented, models, "left").join(interval, models).select(
        *models,
        "common_events",
        from_cents("_full").alias("full_fraud_sum"),
        from_cents(a).alias("prevented_a"),
        from_cents(b).alias("prevented_b"),
        from_cents(b - a).alias("difference"),
        from_cents("_low").alias("difference_low"),
        from_cents("_high").alias("difference_high"),
    )

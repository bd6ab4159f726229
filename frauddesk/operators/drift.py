"""How far each feature's distribution has moved, month by month, from a baseline period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frauddesk.functions.calendar import month_index, year_month
from frauddesk.operators.labels import dedup_events
from frauddesk.operators.ranking import running_total

#: Features compared value by value, and features compared along their order.
TEXT_FEATURES = ["posEntryMode", "mcc", "merchantCountry", "merchantZip"]
NUMERIC_FEATURES = ["transactionAmount", "availableCash"]
#: Width of the value ranges that are ordered in separate tasks.
RANGE_WIDTH = 100


def _value_counts(transactions: DataFrame) -> DataFrame:
    """Events per feature, month and value, checkpointed: text values in ``text``, numbers in ``number``."""
    events = dedup_events(transactions.select("eventId", "transactionTime", *TEXT_FEATURES, *NUMERIC_FEATURES))
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    values = [
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("text"), no_number.alias("number")) for c in TEXT_FEATURES
    ] + [F.struct(F.lit(c).alias("feature"), no_text.alias("text"), F.col(c).alias("number")) for c in NUMERIC_FEATURES]
    long = events.select(
        year_month("transactionTime").alias("year_month"),
        month_index("transactionTime").alias("_month"),
        F.explode(F.array(*values)).alias("_v"),
    )
    return long.groupBy("_v.feature", "year_month", "_month", "_v.text", "_v.number").agg(F.count(F.lit(1)).alias("_c")).checkpoint()


def _wide(count: Column) -> Column:
    """A count as a decimal, so that a product of two counts stays exact."""
    return count.cast("decimal(19,0)")


def feature_drift_report(transactions: DataFrame, baseline_months: int = 12) -> DataFrame:
    """Per feature and month, its distance from the first ``baseline_months`` months that have events.

    For text features this is the total variation distance, half the summed difference of all shares, which
    equals the summed excess of the shares that grew; ``unseen_share`` is the share of values the baseline lacks.
    For numbers it is the greatest difference of the two cumulative distributions. Differences of shares are
    summed and compared as whole numbers over a common denominator, so no result depends on the order of sums.
    """
    if baseline_months < 1:
        raise ValueError(f"the baseline needs at least one month, got {baseline_months}")
    counts = _value_counts(transactions)
    baseline = counts.select("_month").distinct().orderBy("_month").limit(baseline_months)
    last = baseline.agg(F.max("_month")).first()[0]
    in_baseline = F.when(F.col("_month") <= F.lit(last), F.col("_c")).otherwise(0)

    months = counts.groupBy("feature", "year_month", "_month").agg(F.sum("_c").alias("event_count"))
    whole = months.where(F.col("_month") <= F.lit(last)).groupBy("feature").agg(F.sum("event_count").alias("_baseline"))
    sizes = months.join(whole, "feature").drop("_month")  # one row per feature and month
    both = _wide(F.col("event_count")).cast("double") * _wide(F.col("_baseline")).cast("double")

    def gap(month_count: str, baseline_count: str) -> Column:
        return _wide(F.col(month_count)) * _wide(F.col("_baseline")) - _wide(F.col(baseline_count)) * _wide(F.col("event_count"))

    text = counts.where(F.col("feature").isin(TEXT_FEATURES))
    known = text.groupBy("feature", "text").agg(F.sum(in_baseline).alias("_b"))
    matched = text.alias("m").join(
        known.alias("k"), (F.col("m.feature") == F.col("k.feature")) & F.col("m.text").eqNullSafe(F.col("k.text"))
    )
    moved = matched.select("m.feature", "m.year_month", "_c", "_b").join(F.broadcast(sizes), ["feature", "year_month"])
    excess = gap("_c", "_b")
    text_report = moved.groupBy("feature", "year_month", "event_count", "_baseline").agg(
        F.sum(F.when(excess > 0, excess).otherwise(0)).alias("_distance"),
        F.sum(F.when(F.col("_b") == 0, excess).otherwise(0)).alias("_unseen"),
    )

    numbers = counts.where(F.col("feature").isin(NUMERIC_FEATURES))
    value_range = (F.floor(F.col("number") / RANGE_WIDTH), False)
    order = [F.col("number").asc()]
    steps = numbers.groupBy("feature", "number").agg(F.sum(in_baseline).alias("_b"))
    steps = running_total(steps, ["feature"], [value_range], order, ["_b"], ["_b_to"])
    climbs = running_total(numbers, ["feature", "year_month"], [value_range], order, ["_c"], ["_c_to"])
    # A month's own values are where its distribution steps, so the widest gap is at or just before one of them.
    climbs = (
        climbs.join(steps, ["feature", "number"])
        .withColumn("_c_before", F.col("_c_to") - F.col("_c"))
        .withColumn("_b_before", F.col("_b_to") - F.col("_b"))
        .join(F.broadcast(sizes), ["feature", "year_month"])
    )
    widest = F.greatest(F.abs(gap("_c_to", "_b_to")), F.abs(gap("_c_before", "_b_before")))
    number_report = climbs.groupBy("feature", "year_month", "event_count", "_baseline").agg(
        F.max(widest).alias("_distance"), F.lit(None).alias("_unseen")
    )
    return text_report.unionByName(number_report).select(
        "feature",
        "year_month",
        "event_count",
        (F.col("_distance").cast("double") / both).alias("distance"),
        (F.col("_unseen").cast("double") / both).alias("unseen_share"),
    )

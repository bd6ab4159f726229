"""How much fraud value does a review team with monthly capacity K prevent?

Each month the team reviews the K transactions with the highest score (ties by event id); a
reviewed fraud is fully prevented. The loss is the fraud value it does not review. Random
review of K rows is the baseline: its expected loss is ``fraud value * max(n - K, 0) / n``,
and it can also be simulated with B draws without replacement.

Money is summed as whole cents, so totals do not depend on the order in which Spark's partial
sums meet. Per-month top-K runs as a window with a row limit, which Spark applies on each map
task before the shuffle, so a month's rows are never sorted in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frauddesk.functions.calendar import month_index, year_month
from frauddesk.functions.hashing import HASH_BITS, salted_hash
from frauddesk.functions.money import cents, from_cents
from frauddesk.operators.labels import dedup_events, with_fraud_flag
from frauddesk.operators.ranking import number_rows, running_total

#: Default monthly review capacity.
DEFAULT_CAPACITY = 120
#: Default number of random-review draws.
DEFAULT_DRAWS = 300
#: Default salt of the random-review draws.
DRAW_SALT = "random-review"

_LEDGER_PUBLIC = [
    "year_month",
    "txn_count",
    "txns_sum",
    "fraud_count",
    "full_fraud_sum",
    "fraud_loss_sum",
    "random_investigations_fraud_loss_sum",
]


def with_month_columns(df: DataFrame) -> DataFrame:
    """Add ``year_month`` (``2021_3``) and ``_month_index`` (consecutive month numbers)."""
    return df.withColumn("year_month", year_month("transactionTime")).withColumn(
        "_month_index", month_index("transactionTime")
    )


def scored_rows(
    transactions: DataFrame,
    reports: DataFrame,
    scores: DataFrame,
    model: str | None = "trees_v2",
) -> DataFrame:
    """Events scored by a model: ``eventId, score, is_fraud_flag, transactionTime,
    transactionAmount, year_month`` (plus ``modelName``).

    Each event counts once: repeated score rows and repeat deliveries are collapsed, and scored
    events missing from the transactions are dropped. With ``model`` None every model is kept.
    """
    s = scores.where(F.col("modelName").isNotNull()) if model is None else scores.where(F.col("modelName") == model)
    s = s.select("modelName", "eventId", "score").dropDuplicates(["modelName", "eventId"])
    t = dedup_events(transactions.select("eventId", "transactionTime", "transactionAmount"))
    joined = s.join(t, "eventId")
    return with_month_columns(with_fraud_flag(joined, reports))


def evaluation_rows(
    predictions: DataFrame, dataset: DataFrame, transactions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join predictions, labelled dataset and transactions into evaluation rows, once per event (and key).

    A repeat delivery or a repeated report would otherwise multiply an event's rows.
    """
    p = predictions.select(*keys, "eventId", "score").dropDuplicates([*keys, "eventId"])
    flags = dataset.groupBy("eventId").agg(F.max("is_fraud_flag").cast("int").alias("is_fraud_flag"))
    t = dedup_events(transactions.select("eventId", "transactionTime", "transactionAmount"))
    return with_month_columns(p.join(flags, "eventId").join(t, "eventId"))


def _checked_flag() -> Column:
    flag = F.col("is_fraud_flag")
    return F.when(flag.isin(0, 1), flag).otherwise(
        F.raise_error(F.lit("is_fraud_flag must be 0 or 1 for evaluation"))
    ).cast("long")


def _check_capacity(capacity: int) -> None:
    if capacity < 0:
        raise ValueError(f"monthly review capacity must be >= 0, got {capacity}")


#: Hash slices of a month that are ranked apart when more rows are reviewed than Spark cuts on map tasks.
QUEUE_SLICES = 64


def first_per_month(
    rows: DataFrame, order: Sequence[Column], capacity: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Per month, the first ``capacity`` rows in ``order``, numbered 1..K in ``review_rank``.

    Spark cuts each month to K rows on every map task, but only for K up to a session setting. Above it
    the first K of each hash slice of a month are found first, so that no task sorts a whole month.
    """
    _check_capacity(capacity)
    if capacity > int(rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        slices = Window.partitionBy(*keys, "year_month", F.pmod(F.xxhash64("eventId"), F.lit(QUEUE_SLICES))).orderBy(*order)
        rows = rows.withColumn("_place", F.row_number().over(slices)).where(F.col("_place") <= capacity).drop("_place")
    month = Window.partitionBy(*keys, "year_month").orderBy(*order)
    return rows.withColumn("review_rank", F.row_number().over(month)).where(F.col("review_rank") <= capacity)


def review_queue(rows: DataFrame, capacity: int = DEFAULT_CAPACITY, keys: Sequence[str] = ()) -> DataFrame:
    """Per month, the ``capacity`` rows with the highest score (ties by ``eventId``), ranked 1..K."""
    return first_per_month(rows, [F.col("score").desc(), F.col("eventId").asc()], capacity, keys)


def ledgers(
    rows: DataFrame, capacities: Sequence[int], keys: Sequence[str] = ()
) -> DataFrame:
    """Monthly ledgers for several capacities at once, one row per key, capacity and month.

    The rows are ranked once, up to the largest capacity; each capacity then sums the fraud
    value inside its own top K.
    """
    capacities = sorted(set(int(k) for k in capacities))
    if not capacities:
        raise ValueError("at least one capacity is needed")
    for k in capacities:
        _check_capacity(k)
    keys = list(keys)
    flag = _checked_flag()
    value = flag * cents("transactionAmount")
    # Counting scores (every scored row has one) keeps the score column in this branch, so its
    # input is the same plan as the ranking branch's and Spark computes the scored rows once.
    totals = rows.groupBy(*keys, "year_month", "_month_index").agg(
        F.count("score").alias("txn_count"),
        F.sum(cents("transactionAmount")).alias("_txn_cents"),
        F.sum(flag).alias("fraud_count"),
        F.sum(value).alias("_fraud_cents"),
    )
    top = review_queue(rows, max(capacities), keys)
    prevented = top.groupBy(*keys, "year_month").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("review_rank") <= k, value)), F.lit(0)).alias(f"_prevented_{k}")
            for k in capacities
        ]
    )
    wide = totals.join(prevented, [*keys, "year_month"], "left")
    long = wide.unpivot(
        [*keys, "year_month", "_month_index", "txn_count", "_txn_cents", "fraud_count", "_fraud_cents"],
        [f"_prevented_{k}" for k in capacities],
        "_capacity_name",
        "_prevented_cents",
    )
    n = F.col("txn_count")
    capacity = F.regexp_extract("_capacity_name", r"(\d+)$", 1).cast("int")
    out = long.withColumn("capacity", capacity).withColumn(
        "_loss_cents", F.col("_fraud_cents") - F.coalesce(F.col("_prevented_cents"), F.lit(0))
    )
    return out.select(
        *keys,
        "capacity",
        "year_month",
        "_month_index",
        "txn_count",
        from_cents("_txn_cents").alias("txns_sum"),
        F.col("fraud_count").cast("long").alias("fraud_count"),
        from_cents("_fraud_cents").alias("full_fraud_sum"),
        from_cents("_loss_cents").alias("fraud_loss_sum"),
        (
            from_cents("_fraud_cents")
            * F.greatest(n - F.col("capacity"), F.lit(0)).cast("double")
            / n.cast("double")
        ).alias("random_investigations_fraud_loss_sum"),
        "_txn_cents",
        "_fraud_cents",
        "_loss_cents",
    )


def monthly_fraud_loss(rows: DataFrame, capacity: int = DEFAULT_CAPACITY, keys: Sequence[str] = ()) -> DataFrame:
    """The monthly ledger for one capacity (per key), with the exact random-review expectation."""
    return ledgers(rows, [capacity], keys).select(*keys, *_LEDGER_PUBLIC)


def _lgamma(z: Column) -> Column:
    """log Gamma(z) for z >= 1, by Stirling's series after shifting z up by eight."""
    s = z + F.lit(8.0)
    series = (
        (s - 0.5) * F.log(s)
        - s
        + F.lit(0.5 * math.log(2 * math.pi))
        + F.lit(1.0) / (F.lit(12.0) * s)
        - F.lit(1.0) / (F.lit(360.0) * F.pow(s, 3))
        + F.lit(1.0) / (F.lit(1260.0) * F.pow(s, 5))
        - F.lit(1.0) / (F.lit(1680.0) * F.pow(s, 7))
    )
    shift = F.log(z)
    for i in range(1, 8):
        shift = shift + F.log(z + F.lit(float(i)))
    return series - shift


def _log_choose(a: Column, b: Column) -> Column:
    a, b = a.cast("double"), b.cast("double")
    return _lgamma(a + 1) - _lgamma(b + 1) - _lgamma(a - b + 1)


def _hypergeometric_start(n: Column, frauds: Column, reviews: Column) -> Column:
    """log P(X = lo) for the hypergeometric X of (n, frauds, reviews), lo its least value."""
    lo = F.greatest(F.lit(0).cast("long"), reviews + frauds - n)
    return _log_choose(frauds, lo) + _log_choose(n - frauds, reviews - lo) - _log_choose(n, reviews)


def _hypergeometric_draw(n: Column, frauds: Column, reviews: Column, log_start: Column, u: Column) -> Column:
    """Frauds among ``reviews`` rows drawn without replacement from ``n`` rows holding
    ``frauds``, by inverting the hypergeometric distribution at the uniform ``u``.

    The walk starts at the least possible value and steps with the ratio of successive
    probabilities, kept in logs so that no term underflows on the way.
    """
    lo = F.greatest(F.lit(0).cast("long"), reviews + frauds - n)
    hi = F.least(frauds, reviews)
    start = F.struct(
        log_start.alias("logp"), F.lit(0.0).alias("cdf"), F.lit(-1).cast("long").alias("x")
    )

    def step(acc: Column, x: Column) -> Column:
        cdf = acc["cdf"] + F.exp(acc["logp"])
        chosen = F.when(acc["x"] >= 0, acc["x"]).when(cdf >= u, x).otherwise(F.lit(-1).cast("long"))
        xd = x.cast("double")
        ratio = ((frauds - xd) * (reviews - xd)) / ((xd + 1) * (n - frauds - reviews + xd + 1))
        return F.struct(
            (acc["logp"] + F.log(F.greatest(ratio, F.lit(1e-300)))).alias("logp"),
            cdf.alias("cdf"),
            chosen.alias("x"),
        )

    walked = F.aggregate(F.sequence(lo, hi), start, step)
    return F.when(walked["x"] >= 0, walked["x"]).otherwise(hi)


def _floyd_sample(population: Column, size: Column, seed: list[Column]) -> Column:
    """``size`` distinct indices drawn uniformly from ``1..population`` (Floyd's algorithm).

    Each step draws ``t`` uniformly from ``1..j`` with a hash of the seed and ``j``, and keeps
    ``j`` instead when ``t`` was already drawn; the work is ``size`` squared, whatever the
    population.
    """

    def step(acc: Column, j: Column) -> Column:
        t = F.pmod(F.xxhash64(*seed, j), j) + F.lit(1).cast("long")
        return F.when(F.array_contains(acc, t), F.array_append(acc, j)).otherwise(F.array_append(acc, t))

    empty = F.array().cast("array<bigint>")
    drawn = F.aggregate(F.sequence(population - size + 1, population), empty, step)
    return F.when(size > 0, drawn).otherwise(empty)


def random_review_simulation(
    rows: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    draws: int = DEFAULT_DRAWS,
    salt: str = DRAW_SALT,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per month, the mean fraud value lost over ``draws`` random reviews of ``capacity`` rows.

    A draw reviews K of the month's n rows uniformly without replacement. Only frauds matter to
    its loss, so each draw picks how many of the month's f frauds it reviews from the
    hypergeometric law of (n, f, min(K, n)), and then which ones, as a uniform sample of that
    size from the month's frauds numbered 1..f. One pass over the rows keeps the frauds and counts the
    others; the draws cost months times draws times K, neither rows times draws nor frauds times draws.
    The same salt gives the same values.
    """
    _check_capacity(capacity)
    if draws < 1:
        raise ValueError(f"at least one random draw is needed, got {draws}")
    keys = list(keys)
    flag = _checked_flag()
    fraud = flag == 1
    kept = rows.groupBy(
        *keys, "year_month", "_month_index", flag.alias("_fraud"),
        F.when(fraud, F.col("eventId")).alias("eventId"), F.when(fraud, cents("transactionAmount")).alias("_cents"),
    ).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    months = kept.groupBy(*keys, "year_month", "_month_index").agg(
        F.sum("_rows").alias("txn_count"),
        F.sum(F.col("_rows") * F.col("_fraud")).alias("_frauds"),
        F.coalesce(F.sum(F.col("_rows") * F.col("_cents")), F.lit(0)).alias("_fraud_cents"),
    )
    draw_ids = F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("_draw")
    reviews = F.least(F.col("txn_count"), F.lit(capacity).cast("long"))
    per_draw = months.withColumn(
        "_log_start", _hypergeometric_start(F.col("txn_count"), F.col("_frauds"), reviews)
    ).select("*", draw_ids)
    u = salted_hash("year_month", F.lit("#"), F.col("_draw").cast("string"), salt=salt).cast("double") / F.lit(
        float(1 << HASH_BITS)
    )
    per_draw = per_draw.withColumn(
        "_reviewed_frauds",
        _hypergeometric_draw(F.col("txn_count"), F.col("_frauds"), reviews, F.col("_log_start"), u),
    )
    seed = [*[F.col(k) for k in keys], F.col("year_month"), F.col("_draw"), F.lit(salt)]
    picks = per_draw.select(
        *keys,
        "year_month",
        F.explode(_floyd_sample(F.col("_frauds").cast("long"), F.col("_reviewed_frauds"), seed)).alias("_index"),
    )
    frauds = kept.where("_fraud = 1").select(
        *keys,
        "year_month",
        "eventId",
        "_cents",
        salted_hash("eventId", salt=salt).alias("_h"),
        F.explode(F.sequence(F.lit(1).cast("long"), "_rows")).alias("_copy"),
    )
    numbered = number_rows(
        frauds, "_h", ["eventId"], ["eventId", "_cents"], "_index", partition_cols=[*keys, "year_month"], bits=8
    )
    reviewed = (
        picks.join(numbered, [*keys, "year_month", "_index"])
        .groupBy(*keys, "year_month")
        .agg(F.sum("_cents").alias("_reviewed_cents"))
    )
    out = months.join(reviewed, [*keys, "year_month"], "left")
    reviewed_total = F.coalesce(F.col("_reviewed_cents"), F.lit(0))
    loss_cents = F.col("_fraud_cents") * F.lit(draws) - reviewed_total
    return out.select(
        *keys,
        "year_month",
        "_month_index",
        "txn_count",
        (loss_cents.cast("double") / F.lit(100.0 * draws)).alias("random_investigations_fraud_loss_sum"),
    )


def summarize(ledger: DataFrame, keys: Sequence[str] = (), capacities: Sequence[int] = ()) -> DataFrame:
    """One summary row per key (and capacity): monthly means, totals and the prevented ratio.

    Each of ``capacities`` has its row even when nothing was scored: no months, totals of 0, NULL means and ratio.

    Months are listed in date order; money totals come from exact cents; the random-review
    loss is summed in month order. The ratio is NULL when random review prevents nothing.
    """
    keys = list(keys)
    months = F.sort_array(
        F.collect_list(F.struct("_month_index", "year_month", "random_investigations_fraud_loss_sum"))
    )
    agg = ledger.groupBy(*keys, "capacity").agg(
        F.avg(F.col("fraud_count").cast("double")).alias("average_fraud_count"),
        F.avg(F.col("txn_count").cast("double")).alias("average_txn_count"),
        F.transform(months, lambda m: m["year_month"]).alias("month_list"),
        F.coalesce(F.sum("_txn_cents"), F.lit(0)).alias("_txn_cents"),
        F.coalesce(F.sum("_fraud_cents"), F.lit(0)).alias("_fraud_cents"),
        F.coalesce(F.sum("_loss_cents"), F.lit(0)).alias("_loss_cents"),
        F.aggregate(
            months, F.lit(0.0), lambda acc, m: acc + m["random_investigations_fraud_loss_sum"]
        ).alias("baseline_fraud_loss"),
    )
    if capacities and not keys:
        wanted = agg.sparkSession.range(1).select(F.explode(F.array(*[F.lit(int(k)) for k in sorted(set(capacities))])).alias("capacity"))
        no_months = F.array().cast("array<string>")
        agg = wanted.join(agg, "capacity", "left").withColumn("month_list", F.coalesce("month_list", no_months))
        agg = agg.fillna(0, ["_txn_cents", "_fraud_cents", "_loss_cents", "baseline_fraud_loss"])
    full_fraud = from_cents("_fraud_cents")
    baseline_prevented = full_fraud - F.col("baseline_fraud_loss")
    return agg.select(
        *keys,
        F.col("capacity").cast("int").alias("monthly_investigative_capacity"),
        "average_fraud_count",
        "average_txn_count",
        "month_list",
        from_cents("_txn_cents").alias("full_txns_amount"),
        full_fraud.alias("full_fraud"),
        from_cents("_loss_cents").alias("fraud_loss"),
        "baseline_fraud_loss",
        from_cents(F.col("_fraud_cents") - F.col("_loss_cents")).alias("prevented_fraud_loss"),
        baseline_prevented.alias("baseline_prevented_fraud_loss"),
        F.when(baseline_prevented == 0, F.lit(None).cast("double"))
        .otherwise(from_cents(F.col("_fraud_cents") - F.col("_loss_cents")) / baseline_prevented)
        .alias("relative_prevented_loss"),
    )


def evaluate(
    rows: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    draws: int | None = None,
    salt: str = DRAW_SALT,
    keys: Sequence[str] = (),
    simulated: DataFrame | None = None,
) -> DataFrame:
    """The one-row evaluation summary (one row per key).

    With ``draws`` None the baseline is the exact random-review expectation; otherwise it is
    the mean of that many simulated random reviews per month. A baseline that is already known
    can be given as ``simulated``, as :func:`random_review_simulation` returns it.
    """
    keys = list(keys)
    ledger = ledgers(rows, [capacity], keys)
    if simulated is None and draws is not None:
        simulated = random_review_simulation(rows, capacity, draws, salt, keys)
    if simulated is not None:
        simulated = simulated.select(
            *keys, "year_month", F.col("random_investigations_fraud_loss_sum").alias("_simulated")
        )
        ledger = (
            ledger.join(simulated, [*keys, "year_month"])
            .withColumn("random_investigations_fraud_loss_sum", F.col("_simulated"))
            .drop("_simulated")
        )
    return summarize(ledger, keys, [capacity])


def review_precision_by_month(rows: DataFrame, capacity: int = DEFAULT_CAPACITY, keys: Sequence[str] = ()) -> DataFrame:
    """Per key and month, how good the reviewed work list is: rows reviewed, frauds among them,
    their share (precision), the share of the month's frauds caught (recall) and the share of
    the month's fraud value caught (value recall, NULL when the month has no fraud value)."""
    keys = list(keys)
    flag = _checked_flag()
    value = flag * cents("transactionAmount")
    totals = rows.groupBy(*keys, "year_month").agg(
        F.count("score").alias("txn_count"),
        F.sum(flag).alias("fraud_count"),
        F.sum(value).alias("_fraud_cents"),
    )
    top = review_queue(rows, capacity, keys).groupBy(*keys, "year_month").agg(
        F.count(F.lit(1)).alias("reviewed"),
        F.sum(flag).alias("reviewed_frauds"),
        F.sum(value).alias("_caught_cents"),
    )
    joined = totals.join(top, [*keys, "year_month"], "left")
    reviewed = F.coalesce(F.col("reviewed"), F.lit(0)).cast("long")
    caught = F.coalesce(F.col("reviewed_frauds"), F.lit(0)).cast("long")
    caught_cents = F.coalesce(F.col("_caught_cents"), F.lit(0))
    return joined.select(
        *keys,
        "year_month",
        "txn_count",
        reviewed.alias("reviewed"),
        caught.alias("reviewed_frauds"),
        F.when(reviewed > 0, caught / reviewed).alias("precision"),
        F.when(F.col("fraud_count") > 0, caught / F.col("fraud_count")).alias("recall"),
        F.when(F.col("_fraud_cents") != 0, caught_cents / F.col("_fraud_cents")).alias("value_recall"),
    )


def carried_threshold_review(rows: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Fraud prevented when transactions are decided on as they arrive, per month but the first.

    A month's threshold is the lowest score of the review queue of the month before it (the latest one with
    scored rows). Events at or above it are reviewed in order of arrival until ``capacity`` are reviewed.
    ``hindsight_prevented_sum`` is what reviewing the month's own highest scores would have prevented.
    """
    if capacity < 1:
        raise ValueError(f"a threshold needs a monthly capacity of at least 1, got {capacity}")
    lowest = review_queue(rows, capacity).groupBy("year_month", "_month_index").agg(F.min("score").alias("_lowest"))
    thresholds = lowest.select(  # one row per month
        "year_month", F.lag("_lowest").over(Window.orderBy("_month_index")).alias("threshold")
    ).where(F.col("threshold").isNotNull())
    above = rows.join(F.broadcast(thresholds), "year_month").where(F.col("score") >= F.col("threshold"))
    reviewed = first_per_month(above, [F.col("transactionTime").asc(), F.col("eventId").asc()], capacity)
    caught = reviewed.groupBy("year_month").agg(
        F.count("score").alias("_reviewed"), F.sum(_checked_flag() * cents("transactionAmount")).alias("_caught_cents")
    )
    months = ledgers(rows, [capacity]).join(thresholds, "year_month").join(caught, "year_month", "left")
    return months.select(
        "year_month",
        "threshold",
        F.coalesce("_reviewed", F.lit(0)).cast("long").alias("reviewed_count"),
        "fraud_count",
        "full_fraud_sum",
        from_cents(F.coalesce("_caught_cents", F.lit(0))).alias("prevented_sum"),
        from_cents(F.col("_fraud_cents") - F.col("_loss_cents")).alias("hindsight_prevented_sum"),
    )


def _score_bucket() -> Column:
    """Slices of the score that never go backwards along it."""
    return F.least(F.greatest(F.floor(F.col("score") * (1 << 20)), F.lit(-1)), F.lit((1 << 20) + 1))


def budgeted_review(rows: DataFrame, budget: int) -> DataFrame:
    """Per month, what one score threshold prevents when all months share a ``budget`` of reviews.

    The threshold is the lowest score at which no more than ``budget`` events in all score as high. Next to
    it stands what the same number of reviews prevents when every month gets an equal share of them.
    """
    if budget < 0:
        raise ValueError(f"the budget of reviews must be >= 0, got {budget}")
    per_score = rows.groupBy("score").agg(F.count(F.lit(1)).alias("_rows"))
    counted = running_total(per_score, [], [(_score_bucket(), True)], [F.col("score").desc()], ["_rows"], ["_reviewed"])
    threshold = counted.where(F.col("_reviewed") <= budget).agg(F.min("score")).first()[0]
    months = rows.select("year_month").distinct().count()
    reviewed = F.col("score") >= F.lit(threshold).cast("double")
    value = F.when(reviewed, _checked_flag() * cents("transactionAmount"))
    shared = rows.groupBy("year_month").agg(F.count_if(reviewed).alias("reviewed_count"), F.coalesce(F.sum(value), F.lit(0)).alias("_prevented"))
    return ledgers(rows, [budget // max(months, 1)]).join(shared, "year_month").select(
        "year_month",
        F.lit(threshold).cast("double").alias("threshold"),
        "reviewed_count",
        "fraud_count",
        "full_fraud_sum",
        from_cents("_prevented").alias("prevented_sum"),
        from_cents(F.col("_fraud_cents") - F.col("_loss_cents")).alias("equal_share_prevented_sum"),
    )


def capacity_sweep(rows: DataFrame, capacities: Sequence[int] = (0, 30, 60, 120, 240, 480)) -> DataFrame:
    """Loss, baseline loss, prevented loss and ratio for each monthly capacity."""
    summary = summarize(ledgers(rows, capacities), capacities=capacities)
    return summary.select(
        F.col("monthly_investigative_capacity").alias("capacity"),
        "fraud_loss",
        "baseline_fraud_loss",
        "prevented_fraud_loss",
        "relative_prevented_loss",
    )


def _mean_in_month_order(value: Column, order: Column) -> Column:
    """Mean of ``value`` over the group's months, summed in month order so the result does not
    depend on how partial sums meet; NULL values are left out."""
    kept = F.filter(F.sort_array(F.collect_list(F.struct(order.alias("o"), value.alias("v")))), lambda x: x["v"].isNotNull())
    total = F.aggregate(kept, F.lit(0.0), lambda acc, x: acc + x["v"])
    return F.when(F.size(kept) > 0, total / F.size(kept))


def loss_reduction_vs_random(ledger: DataFrame) -> DataFrame:
    """Unweighted mean over months of ``1 - loss / random loss``; months with zero random
    loss are left out."""
    r = F.when(
        F.col("random_investigations_fraud_loss_sum") != 0,
        F.lit(1.0) - F.col("fraud_loss_sum") / F.col("random_investigations_fraud_loss_sum"),
    )
    order = F.col("_month_index") if "_month_index" in ledger.columns else F.col("year_month")
    return ledger.agg(F.count(r).alias("months"), _mean_in_month_order(r, order).alias("reduction_in_loss"))


# --- Random monthly review by salted hash ---------------------------------------------------


def review_outcomes(extended: DataFrame, salt: str, capacity: int) -> DataFrame:
    """Tag each row TP, FP, FN or TN when the first ``capacity`` rows of each month, in salted
    hash order, are reviewed."""
    _check_capacity(capacity)
    keyed = extended.select(
        "eventId",
        "txn_year",
        "txn_month",
        "transactionAmount",
        "reportedTime",
        salted_hash("eventId", salt=salt).alias("_h"),
    )
    numbered = number_rows(
        keyed,
        "_h",
        ["eventId", "reportedTime"],
        ["eventId", "transactionAmount", "reportedTime"],
        "investigate_selection_order",
        partition_cols=["txn_year", "txn_month"],
        bits=12,
    )
    reviewed = F.col("investigate_selection_order") <= capacity
    fraud = F.col("reportedTime").isNotNull()
    label = (
        F.when(reviewed & fraud, "TP")
        .when(reviewed, "FP")
        .when(fraud, "FN")
        .otherwise("TN")
    )
    return numbered.select(
        "eventId",
        "txn_year",
        "txn_month",
        "transactionAmount",
        "reportedTime",
        "investigate_selection_order",
        label.alias("txn_classification"),
    )


def monthly_confusion_ledger(outcomes: DataFrame) -> DataFrame:
    """Per month: distinct events, value, fraud value, fraud value missed, and counts of
    frauds, true positives and false positives; ``rel_month`` counts months from the first."""
    fraud = F.col("reportedTime").isNotNull()
    amount = cents("transactionAmount")
    cls = F.col("txn_classification")
    per_month = outcomes.groupBy("txn_year", "txn_month").agg(
        F.countDistinct("eventId").alias("txn_count"),
        F.sum(amount).alias("_full"),
        F.coalesce(F.sum(F.when(fraud, amount)), F.lit(0)).alias("_fraud"),
        F.coalesce(F.sum(F.when(cls == "FN", amount)), F.lit(0)).alias("_missed"),
        F.count(F.when(fraud, 1)).alias("fraud_count"),
        F.count(F.when(cls == "TP", 1)).alias("tp_count"),
        F.count(F.when(cls == "FP", 1)).alias("fp_count"),
    )
    index = F.col("txn_year") * 12 + F.col("txn_month") - 1
    first = F.min(index).over(Window.partitionBy())
    return per_month.select(
        "txn_year",
        "txn_month",
        "txn_count",
        from_cents("_full").alias("full_txn_amount"),
        from_cents("_fraud").alias("fraud_txn_amount"),
        from_cents("_missed").alias("fraud_txn_amount_after_random_investigation"),
        "fraud_count",
        "tp_count",
        "fp_count",
        (index - first).cast("int").alias("rel_month"),
    )


def monthly_loss_fraction(confusion: DataFrame) -> DataFrame:
    """Fraud loss as a percent of monthly value, with no review and after random review."""
    full = F.col("full_txn_amount")
    return confusion.select(
        "rel_month",
        "txn_year",
        "txn_month",
        F.when(full != 0, F.lit(100.0) * F.col("fraud_txn_amount") / full).alias("full_loss_percent"),
        F.when(
            full != 0, F.lit(100.0) * F.col("fraud_txn_amount_after_random_investigation") / full
        ).alias("after_review_loss_percent"),
    )


def review_capacity_summary(confusion: DataFrame, capacity: int = 400, share: float = 0.7) -> DataFrame:
    """Capacity scaled to the data share (rounded half to even), reviews per row, and the loss
    with and without random review."""
    scaled = int(round(capacity * share))
    full = from_cents(F.sum(cents("fraud_txn_amount")))
    after = from_cents(F.sum(cents("fraud_txn_amount_after_random_investigation")))
    agg = confusion.agg(
        F.avg(F.col("txn_count").cast("double")).alias("average_txn_count"),
        full.alias("full_fraud_amount"),
        after.alias("fraud_amount_after_investigations"),
        _mean_in_month_order(
            F.when(
                F.col("full_txn_amount") != 0,
                F.col("fraud_txn_amount_after_random_investigation") / F.col("full_txn_amount"),
            ),
            F.col("txn_year") * 12 + F.col("txn_month"),
        ).alias("mean_after_loss_fraction"),
    )
    return agg.select(
        F.lit(scaled).cast("int").alias("capacity"),
        "average_txn_count",
        (F.lit(float(scaled)) / F.col("average_txn_count")).alias("investigations_per_txn"),
        "full_fraud_amount",
        "fraud_amount_after_investigations",
        F.when(
            F.col("full_fraud_amount") != 0,
            F.lit(100.0)
            * (F.col("fraud_amount_after_investigations") - F.col("full_fraud_amount"))
            / F.col("full_fraud_amount"),
        ).alias("loss_change_percent"),
        "mean_after_loss_fraction",
    )


# --- Operating points ----------------------------------------------------------------------


def precision_recall_lift(rows: DataFrame, model_col: str = "modelName") -> DataFrame:
    """Per model: precision, recall and lift at every distinct score threshold, plus the end
    point (threshold NULL, recall 0, precision 1).

    Rows are first reduced to one row per model and distinct score; running totals in
    descending score order use buckets of the score, so no model is ordered in one task.
    """
    flag = _checked_flag()
    per_score = rows.where(F.col("score").isNotNull()).groupBy(model_col, "score").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(flag).alias("_pos")
    )
    bucket = _score_bucket()
    order = [F.col("score").desc()]
    positive = running_total(
        per_score, [model_col], [(bucket, True)], order, ["_rows", "_pos"], ["_predicted", "_tp"]
    )
    totals = per_score.groupBy(model_col).agg(F.sum("_rows").alias("_n"), F.sum("_pos").alias("_p"))
    curve = positive.join(totals, model_col).where(F.col("_p") > 0)
    points = curve.select(
        model_col,
        F.col("score").alias("threshold"),
        (F.col("_tp") / F.col("_p")).alias("recall"),
        (F.col("_tp") / F.col("_predicted")).alias("precision"),
        ((F.col("_tp") / F.col("_predicted")) / (F.col("_p") / F.col("_n"))).alias("lift"),
    )
    ends = totals.where(F.col("_p") > 0).select(
        model_col,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"),
        F.lit(1.0).alias("precision"),
        (F.col("_n") / F.col("_p")).cast("double").alias("lift"),
    )
    return points.unionByName(ends)

"""Spread the risk of defrauded accounts to others through the merchants that accounts share."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frauddesk.operators.labels import reported_events


def account_risk_propagation(
    transactions: DataFrame, reports: DataFrame, restart: float = 0.15, tolerance: float = 1e-10
) -> DataFrame:
    """Per account, its ``risk`` and ``lift`` from random walks that start at defrauded accounts.

    A walk goes from an account to one of its merchants, on to one of that merchant's accounts, and starts again with
    probability ``restart`` after each such pair of steps; risk is how often it is at an account. ``lift`` compares
    that with walks that start anywhere. Both are solved at once by conjugate gradients, which need few rounds when
    accounts are well mixed, and never many: the walk's eigenvalues lie between 0 and 1. The error shrinks to
    ``tolerance`` of the result's size. The links are kept in memory or on disk by account and by merchant, so a round
    only sends sums between them. Its result is checkpointed.
    """
    if not 0 < restart < 1:
        raise ValueError(f"the restart share must lie between 0 and 1, got {restart}")
    victims = transactions.join(reported_events(reports), "eventId", "left_semi").select("accountNumber").distinct()
    links = transactions.select("accountNumber", "merchantId").distinct().checkpoint()
    size = links.groupBy("merchantId").agg(F.count(F.lit(1)).alias("_visitors"))
    accounts = links.groupBy("accountNumber").agg(F.count(F.lit(1)).alias("merchant_count"))
    accounts = accounts.join(victims.withColumn("is_victim", F.lit(1)), "accountNumber", "left").na.fill(0, ["is_victim"]).checkpoint()
    every, hit = accounts.agg(F.count(F.lit(1)), F.coalesce(F.sum("is_victim"), F.lit(0))).first()
    if not hit:
        return accounts.select("accountNumber", F.col("is_victim").cast("int"), "merchant_count", F.lit(0.0).alias("risk"), F.lit(0.0).alias("lift"))

    # A merchant with one visitor only sends the walk back, so it needs no place among the links.
    shared = links.join(size.where("_visitors > 1"), "merchantId").checkpoint()
    alone = links.join(size.where("_visitors = 1"), "merchantId", "left_semi").groupBy("accountNumber").agg(F.count(F.lit(1)).alias("_alone"))
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_account, by_merchant = (shared.repartition(parts, key).persist(StorageLevel.DISK_ONLY) for key in ("accountNumber", "merchantId"))
    start = {"r": F.col("is_victim") / F.lit(float(hit)), "u": F.lit(1.0 / every)}
    state = accounts.join(alone, "accountNumber", "left").na.fill(0, ["_alone"])
    # Of each walk: the solution so far, what it misses (_m), and the direction of the next step (_d).
    state = state.select("*", *(v.alias(n) for c, s in start.items() for n, v in ((c, F.lit(0.0)), (f"{c}_m", restart * s), (f"{c}_d", restart * s))))

    def dot(a: str, b: str) -> Column:
        """Product in which steps to a merchant and back are symmetric."""
        return F.sum(F.col(a) * F.col(b) / F.col("merchant_count"))

    missed = state.agg(*(dot(f"{c}_m", f"{c}_m").alias(c) for c in start)).first().asDict()
    enough = {c: m * (tolerance * restart) ** 2 for c, m in missed.items()}
    try:
        while any(missed[c] > enough[c] for c in start):
            out = state.select("accountNumber", *((F.col(f"{c}_d") / F.col("merchant_count")).alias(c) for c in start))
            sent = by_account.join(out, "accountNumber").groupBy("merchantId").agg(*(F.sum(c).alias(c) for c in start))
            back = by_merchant.join(sent, "merchantId").groupBy("accountNumber").agg(*(F.sum(F.col(c) / F.col("_visitors")).alias(f"{c}_w") for c in start))
            state = state.join(back, "accountNumber", "left").na.fill(0.0, [f"{c}_w" for c in start])
            walked = {c: F.col(f"{c}_w") + F.col(f"{c}_d") * F.col("_alone") / F.col("merchant_count") for c in start}
            state = state.withColumns({f"{c}_w": F.col(f"{c}_d") - (1 - restart) * w for c, w in walked.items()}).checkpoint()
            bent = state.agg(*(dot(f"{c}_d", f"{c}_w").alias(c) for c in start)).first()
            step = {c: missed[c] / bent[c] if missed[c] > enough[c] else 0.0 for c in start}
            state = state.withColumns({c: F.col(c) + step[c] * F.col(f"{c}_d") for c in start} | {f"{c}_m": F.col(f"{c}_m") - step[c] * F.col(f"{c}_w") for c in start})
            left = state.agg(*(dot(f"{c}_m", f"{c}_m").alias(c) for c in start)).first().asDict()
            state = state.withColumns({f"{c}_d": F.col(f"{c}_m") + left[c] / missed[c] * F.col(f"{c}_d") if step[c] else F.col(f"{c}_d") for c in start})
            state, missed = state.drop(*(f"{c}_w" for c in start)), left
    finally:
        by_account.unpersist()
        by_merchant.unpersist()
    return state.select("accountNumber", F.col("is_victim").cast("int"), "merchant_count", F.col("r").alias("risk"), (F.col("r") / F.col("u")).alias("lift"))

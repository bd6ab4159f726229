"""Connected components of an edge table, in rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frauddesk.plans.storage import new_run_folder


def components(edges: DataFrame, most_rounds: int = 50) -> DataFrame:
    """Smallest reachable id of every node: ``node`` and ``component``.

    Takes long columns ``a`` and ``b``, neither NULL; direction and repeats do not matter. Each round hangs
    all neighbours of a node on the smallest of them, first the larger neighbours, then the smaller ones,
    until every component is a star around its smallest id. The number of rounds grows with the logarithm
    of the longest path. Every round is written to the shared checkpoint folder.
    """
    spark = edges.sparkSession
    folder = new_run_folder(spark, "components")

    def written(found: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        found.where("a <> b").distinct().write.parquet(f"{folder}/{step}")
        read = spark.read.parquet(f"{folder}/{step}")
        return read, tuple(read.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    now, mark = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    for step in range(1, most_rounds + 1):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(down, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        before = mark
        now, mark = written(smaller, step)
        if mark == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

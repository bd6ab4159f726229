"""Number rows along an order that spans many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frauddesk.plans.storage import new_run_folder

#: ``monotonically_increasing_id`` puts the number of a row's partition above this many bits.
_PARTITION_BITS = 33


def numbered(rows: DataFrame, order: Sequence[Column], group: str | None = None) -> DataFrame:
    """Add ``place``, a row's number from 0 along ``order``, and ``total``, the number of rows.

    With ``group``, a column without NULLs, both are those within the row's group. Rows are dealt out by ranges of the
    order, sorted there and written; only the row counts of the ranges are then added up, so no task sorts a whole
    group. Rows alike in all of ``order`` sit in one range and get neighbouring numbers.
    """
    spark, keys = rows.sparkSession, [group] if group else []
    # Written before the ranges are chosen, because choosing them reads the rows once more.
    plain, ranged = new_run_folder(spark, "unordered"), new_run_folder(spark, "ordered")
    rows.write.parquet(plain)
    by = [*(F.col(k) for k in keys), *order]
    dealt = spark.read.parquet(plain).repartitionByRange(*by).sortWithinPartitions(*by)
    dealt.withColumn("_row", F.monotonically_increasing_id()).write.parquet(ranged)
    placed = spark.read.parquet(ranged).withColumn("_range", F.shiftright("_row", _PARTITION_BITS))
    counts = placed.groupBy(*keys, "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.select(
        *keys, "_range", (F.sum("_rows").over(before) - F.col("_rows") - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("total")
    )
    joined = placed.join(counts, [*keys, "_range"])
    return joined.select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "total")

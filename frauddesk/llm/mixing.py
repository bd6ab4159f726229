"""Mix sources to target weights by apportioning equal blocks of words.

Each source's documents are laid out in seeded order over shards of bounded size. Sainte-Lague
apportionment gives every shard a whole number of equal blocks by highest quotients, and a seeded run of
blocks is then taken from the shard. Quotas beyond a shard's own size mean whole repeats of it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from frauddesk.llm.arrays import text_chunks, utf8, word_spans
from frauddesk.plans.storage import new_run_folder


def source_targets(totals: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size): its share of all words by weight.

    Sources in code-point order, NULL last, take the weights in turn. No target exceeds
    ``max_repeats`` times its source's size; what is cut off goes to the others by weight. With r the
    capped size per unit of weight, exactly the sources with the smallest r are capped, so one pass in
    that order finds the common level of the rest. The table has one row per source, so ordering all
    of it is cheap.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (
        totals.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(turn - 1, F.lit(len(weights))) + 1))
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    )
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "source", "level"))).over(everything)["level"]
    return levels.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))).select("source", "source_size", "target")


def apportion(cells: DataFrame, block: int, order: Sequence[str | Column]) -> DataFrame:
    """Add ``quota``, whole blocks per row, to rows with a positive or zero ``claim`` in words.

    Sainte-Lague: the k-th block of a row has quotient claim / (2k - 1), and the highest quotients win.
    Two divisors that bound the true one give every row its certain blocks; only the blocks between them,
    at most about two per row, are ranked against each other.
    """
    every = Window.partitionBy()
    n, total = F.sum(F.when(F.col("claim") > 0, 1).otherwise(0)).over(every), F.sum("claim").over(every)
    bounded = (
        cells.withColumn("_blocks", F.round(total / block))
        .withColumn("_certain", F.floor(F.when(F.col("_blocks") > n / 2, F.col("claim") * (F.col("_blocks") - n / 2) / total + 0.5).otherwise(0.0)))
        .withColumn("_possible", F.coalesce(F.floor(F.col("claim") * (F.col("_blocks") + n / 2) / total + 0.5), F.lit(0)))
        .withColumn("_certain", F.coalesce("_certain", F.lit(0)))
        .withColumn("_open", F.col("_blocks") - F.sum("_certain").over(every))
    )
    seats = bounded.withColumn("_k", F.explode_outer(F.when(F.col("_possible") > F.col("_certain"), F.sequence(F.col("_certain") + 1, F.col("_possible")))))
    place = F.row_number().over(Window.orderBy((F.col("claim") / (2 * F.col("_k") - 1)).desc_nulls_last(), *order))
    won = F.when(F.col("_k").isNotNull() & (place <= F.col("_open")), 1).otherwise(0)
    return seats.withColumn("_won", won).groupBy(*cells.columns).agg((F.first("_certain") + F.sum("_won")).alias("quota"))


def _span(start: Column, stop: Column, repeats: Column) -> Column:
    return F.struct(*(x.cast("long").alias(name) for name, x in (("start", start), ("stop", stop), ("repeats", repeats))))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, block_words: int = 32, shard_words: int = 1_000_000, seed: int = 17, key: str = "doc_id") -> DataFrame:
    """Which words a mix with the given source weights takes from every document.

    Takes ``doc_id``, ``text`` and ``source``; returns doc_id, source, size (words: runs of anything but
    space, tab and line breaks; 0 for NULL), source_size, target (words, see ``source_targets``), spans (the
    taken words: start, stop (exclusive) and repeats) and taken (their number, repeats counted; never more
    than ``max_repeats`` times size). ``key`` names a column, also returned, that tells rows apart where
    doc_id does not. A source's taken words differ
    from its target by less than about one block per shard. Every choice is a seeded hash of the
    doc_id, so reruns agree. Documents without words are never taken. Word counts are written once to
    the shared checkpoint folder.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "document-sizes")
    ids = list(dict.fromkeys(["doc_id", key]))
    seeded = lambda n: F.xxhash64(F.lit(n), F.coalesce("doc_id", key))
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    documents.select(*ids, "source", size.alias("size")).write.parquet(folder)
    sized = spark.read.parquet(folder)

    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    placed = (
        sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("shard", F.pmod(seeded(seed), shards))
    )
    keys = [F.col("source").asc_nulls_last(), F.col("shard")]
    cells = placed.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"), (F.first("target") * F.sum("size") / F.greatest(F.first("source_size"), F.lit(1))).alias("claim"))
    quotas = apportion(cells, block_words, keys).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "cell_size", F.least(F.col("quota") * block_words, F.col("cell_size") * max_repeats).cast("long").alias("take")
    )
    line = Window.partitionBy("source", "shard").orderBy(seeded(seed + 1), "doc_id", "size", key).rowsBetween(Window.unboundedPreceding, 0)
    cell, stop = F.greatest("cell_size", F.lit(1)), F.col("stop")
    rest, begin = F.col("take") % cell, F.col("begin")
    start = stop - F.col("size")
    part = lambda first: _span(F.greatest(start, first) - start, F.least(stop, first + rest) - start, F.lit(1))
    spans = F.array(_span(F.lit(0), F.col("size"), F.floor(F.col("take") / cell)), part(begin), part(begin - cell))
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + (s["stop"] - s["start"]) * s["repeats"])
    return (
        placed.withColumn("stop", F.sum("size").over(line))
        .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
        .withColumn("begin", F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), F.ceil(cell / block_words)) * block_words)
        .withColumn("spans", F.filter(spans, lambda s: (s["stop"] > s["start"]) & (s["repeats"] > 0)))
        .select(*ids, "source", "size", "source_size", "target", "spans", taken.alias("taken"))
    )


def _cut(batches) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        data, bounds = utf8(chunk["text"])
        first, stop, of_document = word_spans(data, bounds)
        texts = []
        for row, spans in enumerate(chunk["spans"].to_pylist()):
            at, end = int(of_document[row]), int(of_document[row + 1])
            texts.append([])
            for span in spans:
                a = bounds[row] if span["start"] == 0 else first[at + span["start"]]
                b = bounds[row + 1] if at + span["stop"] == end else stop[at + span["stop"] - 1]
                texts[-1] += [data[a:b].tobytes().decode()] * span["repeats"]
        kept = chunk.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.list_(pa.string()))], names=[*kept.schema.names, "texts"])


def with_taken_texts(mix: DataFrame, documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``texts`` to a result of ``mix_sources``: the text of each taken span, as often as it is taken.

    ``key`` must be unique and never NULL. A span that begins or ends with its document keeps the spaces there.
    """
    schema = StructType([*mix.schema, StructField("texts", ArrayType(StringType()))])
    return mix.join(documents.select(key, "text"), key).select(*mix.columns, "text").mapInArrow(_cut, schema)

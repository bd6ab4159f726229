"""Exact running totals and row numbers without sorting all rows in one task.

A window ordered over a whole table, or over a whole calendar month, runs in a single task.
Here the ordered rows are first cut into buckets that are monotone in the sort order (a slice of
a hash, or a coarse key): bucket totals form a small table whose running offsets are cheap, and
each bucket is ordered in its own task. Identical rows are collapsed into one row with a count
before any shuffle, so a key with a huge number of copies costs one row, and copies are
expanded back into consecutive numbers spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frauddesk.functions.hashing import HASH_BITS

#: Copies of one row are expanded in pieces of this many rows, dealt out to different tasks.
SPREAD_ABOVE = 1 << 17


def running_total(
    df: DataFrame,
    partition_cols: Sequence[str],
    buckets: Sequence[tuple[Column, bool]],
    order_cols: Sequence[Column],
    value_cols: Sequence[str],
    out_cols: Sequence[str],
) -> DataFrame:
    """Add ``out_cols``, running sums of ``value_cols`` in ``order_cols`` within each partition.

    ``buckets`` are ``(expression, descending)`` pairs whose values never go backwards along
    ``order_cols``, so that the rows of a bucket sit together in the order. The bucket totals
    are a small table (one row per partition and bucket) and each bucket is ordered in its own
    window task.
    """
    names = [f"_bucket{i}" for i in range(len(buckets))]
    with_buckets = df.select("*", *[b.alias(n) for (b, _), n in zip(buckets, names)])
    totals = with_buckets.groupBy(*partition_cols, *names).agg(
        *[F.sum(v).alias(f"_total{i}") for i, v in enumerate(value_cols)]
    )
    bucket_order = [
        F.col(n).desc() if descending else F.col(n).asc() for n, (_, descending) in zip(names, buckets)
    ]
    to_here = Window.partitionBy(*partition_cols).orderBy(*bucket_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = totals.select(
        *partition_cols,
        *names,
        *[
            (F.sum(f"_total{i}").over(to_here) - F.col(f"_total{i}")).alias(f"_offset{i}")
            for i in range(len(value_cols))
        ],
    )
    within = Window.partitionBy(*partition_cols, *names).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = with_buckets.select(
        "*", *[F.sum(v).over(within).alias(f"_within{i}") for i, v in enumerate(value_cols)]
    )
    joined = ranked.join(offsets, [*partition_cols, *names])
    for i, out in enumerate(out_cols):
        joined = joined.withColumn(out, F.col(f"_offset{i}") + F.col(f"_within{i}"))
    helpers = [f"_offset{i}" for i in range(len(value_cols))] + [f"_within{i}" for i in range(len(value_cols))]
    return joined.drop(*helpers, *names)


def _numbers(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last))


def expand_copies(df: DataFrame, first_col: str, count_col: str, out_col: str) -> DataFrame:
    """One row per copy, numbered ``first .. first + count - 1`` in ``out_col``.

    Every row is cut into pieces that are dealt out before they are expanded, so no single task
    writes all copies of a hot row.
    """
    first, count = F.col(first_col), F.col(count_col)
    piece = F.lit(SPREAD_ABOVE).cast("long")
    start = first + F.col("_piece") * piece
    pieces = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((count - 1) / piece).cast("long")))
    dealt = df.withColumn("_piece", pieces).repartition("_piece", first_col)
    return dealt.withColumn(out_col, _numbers(start, F.least(first + count - 1, start + piece - 1))).drop("_piece")


def number_rows(
    df: DataFrame,
    hash_col: str,
    tie_cols: Sequence[str],
    payload_cols: Sequence[str],
    out_col: str,
    partition_cols: Sequence[str] = (),
    bits: int = 16,
) -> DataFrame:
    """Number the rows of each partition 1..n by ``hash_col``, then ``tie_cols`` ascending.

    NULL ties sort first. The result has ``partition_cols``, ``payload_cols`` and ``out_col``,
    one row per input row; rows equal in all of these are copies and get consecutive numbers.
    The distinct groups are checkpointed (eagerly) in the session's checkpoint folder.
    """
    keys = list(dict.fromkeys([*partition_cols, hash_col, *tie_cols, *payload_cols]))
    # The distinct groups feed the bucket totals and the bucket windows; checkpointing them in
    # the shared folder computes the hashes and the grouping once.
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).checkpoint()
    rest = [c for c in payload_cols if c not in tie_cols and c != hash_col and c not in partition_cols]
    order_names = [hash_col, *tie_cols, *rest]
    order = [F.col(c).asc_nulls_first() for c in order_names]
    bucket = F.shiftright(F.col(hash_col), HASH_BITS - bits)
    ranked = running_total(groups, partition_cols, [(bucket, False)], order, ["_copies"], ["_last"])
    firsts = ranked.withColumn("_first", F.col("_last") - F.col("_copies") + 1)
    outputs = list(dict.fromkeys([*partition_cols, *payload_cols]))
    # Rows with few copies are expanded where they are; only hot ones, if any, are dealt out again.
    hot = F.col("_copies") > SPREAD_ABOVE
    last = F.col("_first") + F.col("_copies") - 1
    numbered = firsts.where(~hot).withColumn(out_col, _numbers(F.col("_first"), last)).select(*outputs, out_col)
    if groups.where(hot).isEmpty():
        return numbered
    return numbered.unionByName(expand_copies(firsts.where(hot), "_first", "_copies", out_col).select(*outputs, out_col))


@dataclass(frozen=True)
class Cut:
    """Where the first ``take`` rows of an order end.

    ``key`` holds the hash and tie values of the group of identical keys where the cut falls;
    ``inside`` of its ``copies`` rows come before the cut. ``key`` is None when ``take`` is 0.
    """

    take: int
    key: tuple | None
    inside: int
    copies: int


def find_cut(
    df: DataFrame,
    hash_col: str,
    tie_cols: Sequence[str],
    take: int | Callable[[int], int],
    bits: int = 12,
    collect_below: int = 10_000,
) -> Cut:
    """Find the key at which the first ``take`` rows, by hash then ties, end.

    ``take`` may be a function of the row count, which the first pass finds anyway. Rows are
    counted per hash bucket; only the bucket holding the cut is refined, with ever finer slices
    of the hash, until it holds at most ``collect_below`` rows (or a single hash value), and
    then its distinct keys are sorted. Usually that is two passes over the data. Only bucket
    counts (at most ``2**bits`` rows) and that last bucket's keys reach the Spark driver.
    """
    h = F.col(hash_col)
    lo, width_bits, need = 0, HASH_BITS, None
    while True:
        # One mention of the hash, as a filter works it out anew for each.
        in_range = df if width_bits == HASH_BITS else df.where(F.shiftright(h, width_bits) == F.lit(lo >> width_bits))
        if width_bits == 0:
            break
        step_bits = min(bits, width_bits)
        shift = width_bits - step_bits
        counts = sorted(
            in_range.groupBy(F.shiftright(h - F.lit(lo), shift).alias("b")).count().collect(),
            key=lambda r: r["b"],
        )
        if need is None:
            total = sum(r["count"] for r in counts)
            need = take(total) if callable(take) else take
            wanted = need
            if need <= 0:
                return Cut(take=0, key=None, inside=0, copies=0)
            if need > total:
                raise ValueError("fewer rows than the cut asks for")
        before, crossing = 0, 0
        for r in counts:
            if before + r["count"] >= need:
                lo += r["b"] << shift
                need -= before
                width_bits = shift
                crossing = r["count"]
                break
            before += r["count"]
        if crossing <= collect_below:
            in_range = df.where(F.shiftright(h, width_bits) == F.lit(lo >> width_bits))
            break
    groups = (
        in_range.groupBy(hash_col, *tie_cols)
        .count()
        .orderBy(F.col(hash_col).asc(), *[F.col(c).asc() for c in tie_cols])
        .coalesce(1)
        .collect()
    )
    before = 0
    for g in groups:
        if before + g["count"] >= need:
            key = tuple(g[c] for c in [hash_col, *tie_cols])
            return Cut(take=wanted, key=key, inside=need - before, copies=g["count"])
        before += g["count"]
    raise ValueError("fewer rows than the cut asks for")


def key_compare(cut: Cut, hash_col: str, tie_cols: Sequence[str]) -> tuple[Column, Column]:
    """Columns that are true for rows strictly before, and rows equal to, the cut key."""
    if cut.key is None:
        return F.lit(False), F.lit(False)
    names = [hash_col, *tie_cols]
    before = F.lit(False)
    equal = F.lit(True)
    for name, value in zip(names, cut.key):
        col = F.col(name)
        lit = F.lit(value)
        before = before | (equal & (col < lit))
        equal = equal & col.eqNullSafe(lit)
    return before, equal


def up_to(cut: Cut, hash_col: str, tie_cols: Sequence[str]) -> Column:
    """Column that is true for rows before the cut key or equal to it; NULL ties sort first.

    The hash is mentioned once, so a filter on a computed hash works it out once a row.
    """
    names = [hash_col, *tie_cols]
    return F.struct(*names) <= F.struct(*[F.lit(value).alias(name) for name, value in zip(names, cut.key)])

"""The Merkle manifest against a plain build of the same trees."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
from pyspark.sql import functions as F

from frauddesk.llm.manifest import addresses, build_manifest, folded, prove_rows, row_digest, sized
from frauddesk.llm.queries import dataset_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, note string"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(found[-1][i : i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def steps(tree, at):
    for level in tree[:-1]:
        first = at // 16 * 16
        yield level[first:at], level[at + 1 : first + 16]
        at //= 16


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[3], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        by_source[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1])))
        trees[source] = levels([leaf(r, r[1]) for r in by_source[source]])
    top = levels([trees[s][-1][0] for s in sources])
    for place, source in enumerate(sources):
        for at, row in enumerate(by_source[source]):
            path = [*steps(trees[source], at), *steps(top, place)]
            end = leaf(row, row[1])
            if zlib.crc32(str("" if row[0] is None else row[0]).encode()) % 5 == 0 and row[1] is not None:
                end = leaf(row, "".join(c.lower() if c.isascii() else c for c in row[1]))
            for before, after in path:
                end = digest([*before, end, *after])
            root = top[-1][0]
            yield row[0], leaf(row, row[1]), trees[source][-1][0], root, digest(d for b, a in path for d in (*b, *a)), end, end == root


def test_manifest_equals_plain_trees(spark, scratch):
    rows = [(i, f"Text É {i}", "en", "big", i, "x") for i in range(4200)]  # more leaves than a block has
    rows += [(i, None if i % 3 else "", None, f"s{i % 18}", None, None) for i in range(-40, 0)]
    rows += [(None, "A", "", None, 1, "x"), (None, None, None, None, None, None), (7, "Tie", "en", "", 3, "x"), (7, "Tie", "en", "", 3, "x"), (7, "tie", "en", "", 3, "x")]
    rows += [(9000, "Long " * 200_000, "de", "é", 1, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    key = lambda row: tuple(str(v) for v in row)
    assert sorted(map(tuple, dataset_manifest(spark, scratch).collect()), key=key) == sorted(expected(rows), key=key)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "s", "ab" * 32)], "doc_id long, source string, digest string")
    row = prove_rows(build_manifest(one)).first()
    assert (row["subroot"], row["root"], row["steps"]) == ("ab" * 32, "ab" * 32, [])
    none = build_manifest(one.where("doc_id > 1"))
    assert none.root is None and prove_rows(none).count() == 0


def test_van_emde_boas_order_keeps_subtrees_together():
    where = addresses(4)
    assert sorted(np.concatenate(where).tolist()) == list(range(1 + 16 + 256 + 4096))
    for parent, place in enumerate(where[2].tolist()):
        assert where[3][parent * 16 : parent * 16 + 16].tolist() == list(range(place + 1, place + 17))


def test_values_cannot_run_into_each_other(spark):
    rows = spark.createDataFrame([("ab", "c", None), ("a", "bc", None), ("a", None, "bc"), ("-", "é", "")], "a string, b string, c string")
    assert rows.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).distinct().count() == 4
    assert [r[0] for r in rows.select(sized(F.col("b"))).collect()] == ["1:c", "2:bc", "-", "2:é"]
    proof = F.array(F.struct(F.lit("x").alias("before"), F.lit("y").alias("after")))
    assert rows.select(folded(F.lit("d"), proof)).first()[0] == digest("xdy")

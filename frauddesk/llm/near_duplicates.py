"""Group near-duplicate documents with a multi-index Hamming join of MinHash signatures.

A document is its set of word shingles. Its signature has ``CHUNKS * PER_CHUNK`` symbols of 16 bits, each the
low bits of one minimum hash; two documents differ in a symbol with one minus their Jaccard similarity.
If two signatures differ in fewer than ``2 * CHUNKS`` symbols, some chunk has at most one difference, so
indexing every chunk once for each symbol it may be wrong in meets all such pairs. Pairs within that
distance form candidate groups, and inside each group links are confirmed on the full shingle sets.

Documents with equal sets are joined before anything else, and groups are explored outward from one member,
so a large group of copies needs about as many comparisons as members, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frauddesk.llm.arrays import LOWER, Rolling, mix, text_chunks, utf8, whole_groups, word_hashes, word_spans
from frauddesk.llm.components import components
from frauddesk.plans.storage import new_run_folder

CHUNKS, PER_CHUNK = 12, 4
SYMBOLS = CHUNKS * PER_CHUNK
#: Largest number of differing symbols at which two documents are still compared in full. Documents of
#: similarity 0.80 differ in more with a probability of about one in 300,000, of 0.85 in one in 75 million.
DISTANCE = 2 * CHUNKS - 1
_FACTORS = np.random.default_rng(7).integers(1, 2**63, (2, SYMBOLS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, and their bounds.

    A-Z is lower-cased; a document with fewer words than a shingle has one shingle, its whole sequence.
    """
    data = LOWER[data]
    first, stop, of_document = word_spans(data, bounds)
    rolling = Rolling(word_hashes(data, first, stop))
    every = mix(rolling.every(words))
    sets = []
    for a, b in zip(of_document[:-1].tolist(), of_document[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(every[a : b - words + 1]))
        else:
            sets.append(mix(rolling.of(np.array([a]), np.array([b])))[: b - a])
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int64)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of 16-bit symbols for each non-empty set."""
    heads = bounds[:-1][np.diff(bounds) > 0]
    least = [np.minimum.reduceat((hashes ^ a) * b, heads) for a, b in _FACTORS.T] if len(heads) else [hashes[:0]] * SYMBOLS
    return (mix(np.stack(least, 1)) & np.uint64(0xFFFF)).astype(np.uint16)


def _sketch(words: int):
    def run(batches) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes, bounds = shingle_sets(*utf8(chunk["text"]), words)
            size, full = np.diff(bounds), np.flatnonzero(np.diff(bounds))
            heads = bounds[:-1][full]
            keys = [np.zeros(len(size), np.int64) for _ in range(2)]
            for key, values in zip(keys, (hashes, mix(hashes ^ _FACTORS[0, 0]))):
                key[full] = np.add.reduceat(values, heads).view(np.int64) if len(heads) else 0
            packed = np.full(len(size), None, object)
            packed[full] = [row.tobytes() for row in signatures(hashes, bounds)]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(size), *map(pa.array, keys), pa.array(packed, pa.binary())], names=["doc_id", "n_shingles", "k1", "k2", "signature"])

    return run


def _unpack(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def _index(batches) -> Iterator[pa.RecordBatch]:
    """A key for every chunk and every symbol of it that may differ."""
    for batch in batches:
        symbols = _unpack(batch["signature"]).astype(np.uint64)
        keys = []
        for chunk in range(CHUNKS):
            for wild in range(PER_CHUNK):
                key = np.full(len(symbols), chunk * PER_CHUNK + wild, np.uint64)
                for i in range(PER_CHUNK):
                    if i != wild:
                        key = mix(key * np.uint64(65537) + symbols[:, chunk * PER_CHUNK + i])
                keys.append(key.view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.tile(batch["doc_id"].to_numpy(), SYMBOLS))], names=["key", "doc_id"])


def _nearby(batches) -> Iterator[pa.RecordBatch]:
    """Edges that connect, inside each key, whatever is within ``DISTANCE``."""
    for group in whole_groups(batches, "key", 5000):
        key, ids, symbols = group["key"].to_numpy(), group["doc_id"].to_numpy(), _unpack(group["signature"])
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(heads, len(key)))
        first = np.repeat(heads, sizes)
        near = (symbols != symbols[first]).sum(1) <= DISTANCE
        edges = [np.stack([ids[first[near]], ids[near]])]
        for head in heads[np.add.reduceat(~near, heads) > 0].tolist():
            rows = np.arange(head, head + sizes[np.searchsorted(heads, head)])
            queue, left = rows[near[rows]][1:].tolist(), rows[~near[rows]]
            while len(left):
                if queue:
                    at = queue.pop()
                else:
                    at, left = int(left[0]), left[1:]
                close = (symbols[left] != symbols[at]).sum(1) <= DISTANCE
                edges.append(np.stack([np.full(close.sum(), ids[at]), ids[left[close]]]))
                queue += left[close].tolist()
                left = left[~close]
        a, b = np.concatenate(edges, 1)
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])


def _confirm(percent: int):
    """Components of the true links inside each candidate group."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "block", 200):
            block, ids = group["block"].to_numpy(), group["doc_id"].to_numpy()
            found = ids.copy()
            heads = np.flatnonzero(np.append(True, block[1:] != block[:-1])).tolist()
            for a, b in zip(heads, [*heads[1:], len(ids)]):
                raw = group["shingles"].slice(a, b - a).to_pylist()
                size = np.array([len(r) // 8 for r in raw])
                values, member = np.unique(np.frombuffer(b"".join(raw), np.uint64), return_inverse=True)
                bounds = np.append(0, np.cumsum(size))
                left, queue = np.arange(b - a), []
                elements, owner = member, np.repeat(left, size)
                while len(left):
                    if not queue:
                        queue, root = [int(left[0])], int(left[0])
                        keep = owner != root
                        left, elements, owner = left[1:], elements[keep], owner[keep]
                    at = queue.pop()
                    marked = np.zeros(len(values), bool)
                    marked[member[bounds[at] : bounds[at + 1]]] = True
                    shared = np.bincount(owner[marked[elements]], minlength=b - a)[left]
                    linked = left[100 * shared >= percent * (size[left] + size[at] - shared)]
                    if len(linked):
                        found[a + linked] = ids[a + root]
                        queue += linked.tolist()
                        gone = np.zeros(b - a, bool)
                        gone[linked] = True
                        left, elements, owner = left[~gone[left]], elements[~gone[owner]], owner[~gone[owner]]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], names=["class", "component_id"])

    return run


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` percent of their shingles.

    Takes ``doc_id`` (unique) and ``text``. Returns doc_id, n_shingles and component_id, the smallest doc_id
    reachable over links, itself included. Words are runs of anything but space, tab and line breaks, with
    A-Z lower-cased. A text without words, or NULL, has an empty set and is linked with nothing. A row
    without a doc_id joins the group of a text with the same set, and has no component_id if there is none. Use
    ``percent`` from 80 up; below, signatures miss more of the pairs.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "shingle-sets")
    texts = documents.select("doc_id", "text")
    texts.mapInArrow(_sketch(shingle_words), "doc_id long, n_shingles long, k1 long, k2 long, signature binary").write.parquet(folder)
    sketches = spark.read.parquet(folder)
    classes = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("k1", "k2", "signature").agg(F.min("doc_id").alias("doc_id"))
    classes.write.parquet(f"{folder}-classes")
    classes = spark.read.parquet(f"{folder}-classes")

    keyed = classes.select("doc_id", "signature").mapInArrow(_index, "key long, doc_id long")
    shared = keyed.withColumn("rows", F.count("*").over(Window.partitionBy("key"))).where("rows > 1").select("key", "doc_id")
    candidates = shared.join(classes.select("doc_id", "signature"), "doc_id").repartition("key").sortWithinPartitions("key", "doc_id")
    blocks = components(candidates.mapInArrow(_nearby, "a long, b long")).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))

    def full_sets(batches) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes, bounds = shingle_sets(*utf8(chunk["text"]), shingle_words)
            sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([chunk["block"], chunk["doc_id"], pa.array(sets, pa.binary())], names=["block", "doc_id", "shingles"])

    # candidates grow with the corpus: a merge join at every size, never a broadcast that holds for small ones only
    confirmed = (
        texts.join(blocks.hint("merge"), "doc_id")
        .mapInArrow(full_sets, "block long, doc_id long, shingles binary")
        .repartition("block")
        .sortWithinPartitions("block", "doc_id")
        .mapInArrow(_confirm(percent), "class long, component_id long")
    )
    of_class = classes.select("k1", "k2", F.col("doc_id").alias("class")).join(confirmed, "class", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "class", "doc_id")).otherwise(F.col("doc_id"))
    return sketches.select("doc_id", "n_shingles", "k1", "k2").join(of_class, ["k1", "k2"], "left").select("doc_id", "n_shingles", component.alias("component_id"))

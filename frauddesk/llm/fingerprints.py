"""Winnowing fingerprints of documents.

Every run of ``gram`` characters is hashed, and from each window of ``window`` neighbouring hashes the
smallest is kept, the rightmost on ties. Any passage of at least ``window + gram - 1`` characters that two
texts share therefore leaves a common hash in both fingerprints, and the kept positions say where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frauddesk.llm.arrays import Rolling, mix, sliding_min, text_chunks, windows_inside

_LOW = np.uint64(0xFFFFFFFF)
#: One kept gram: its hash and the characters since the last one kept.
_ENTRY = np.dtype([("hash", ">u4"), ("gap", ">u4")])


def winnow(texts: Sequence[str], gram: int = 16, window: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kept grams of all texts: index of the text, 32-bit hash, position in code points.

    A text with fewer than ``window`` grams has one window; one shorter than a gram counts as one gram.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(t) for t in texts], np.int64)
    bounds = np.append(0, np.cumsum(lengths))
    rolling = Rolling(mix(codes + np.uint64(1)))
    grams = mix(rolling.every(gram)) & ~_LOW
    places = grams | (_LOW - np.arange(len(grams), dtype=np.uint64))
    at = windows_inside(bounds, window + gram - 1)
    least = sliding_min(places, window)[at] if len(at) else places[:0]
    kept = least[np.append(True, least[1:] != least[:-1])[: len(least)]]
    single = []
    for text in np.flatnonzero((lengths > 0) & (lengths < window + gram - 1)).tolist():
        a, b = int(bounds[text]), int(bounds[text + 1])
        if b - a >= gram:
            single.append(places[a : b - gram + 1].min())
        else:
            whole = mix(rolling.of(np.array([a]), np.array([b])))[0]
            single.append((whole & ~_LOW) | (_LOW - np.uint64(a)))
    kept = np.concatenate([kept, np.array(single, np.uint64)])
    position = (_LOW - (kept & _LOW)).astype(np.int64)
    order = np.argsort(position, kind="stable")
    position, hashes = position[order], (kept[order] >> np.uint64(32)).astype(np.int64)
    text = np.searchsorted(bounds, position, side="right") - 1
    return text, hashes, position - bounds[text]


def encode(n: int, text: np.ndarray, hashes: np.ndarray, position: np.ndarray) -> list[str]:
    """One string per text: for each kept gram, 8 hex digits of hash and 8 of distance to the last one."""
    entries = np.zeros(len(text), _ENTRY)
    entries["hash"] = hashes
    gap = np.diff(position, prepend=0)
    bounds = np.searchsorted(text, np.arange(n + 1))
    heads = np.unique(bounds[:-1][bounds[:-1] < len(text)])
    gap[heads] = position[heads]
    entries["gap"] = gap
    raw, width = entries.tobytes().hex(), 2 * _ENTRY.itemsize
    return [raw[a * width : b * width] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def likeness(n: int, one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Shared share of the hashes of text i in ``one`` and text i in ``other``; 1 if neither has any."""
    a, b = (np.unique(text << 32 | hashes) for text, hashes in (one, other))
    shared = np.bincount(np.intersect1d(a, b, assume_unique=True) >> 32, minlength=n)
    total = np.bincount(a >> 32, minlength=n) + np.bincount(b >> 32, minlength=n) - shared
    return np.where(total > 0, shared / np.maximum(total, 1), 1.0)


def followed(documents: DataFrame) -> DataFrame:
    """Lay ``documents`` (doc_id, text) out so that each row's successor by doc_id is the next row.

    Rows are cut into ranges of doc_id; each range also gets the first row of the next one, marked
    ``guest``, and the last range that of the first. Only the ranges' limits reach the driver.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(documents.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    place = F.coalesce(F.array_size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("doc_id"))), F.lit(0)) if cuts else F.lit(0)
    placed = documents.withColumn("range", place.cast("int"))
    heads = sorted((r["range"], r["doc_id"]) for r in placed.where("doc_id IS NOT NULL").groupBy("range").agg(F.min("doc_id").alias("doc_id")).collect())
    if heads:
        before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
        guests = documents.where(F.col("doc_id").isin(list(before))).withColumn(
            "range", F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("doc_id")).cast("int")
        )
    else:  # no row has a doc_id, so all lie in one range and the first follows the last
        guests = documents.orderBy(F.col("text").asc_nulls_first()).limit(1).withColumn("range", F.lit(0))
    both = placed.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    return both.repartitionByRange(ranges, "range").sortWithinPartitions("range", "guest", F.col("doc_id").asc_nulls_first(), "text")


def fingerprint_documents(documents: DataFrame, gram: int = 16, window: int = 64) -> DataFrame:
    """Fingerprint every whole text and an edited copy of it, and compare it with both neighbours.

    The edited copy has its last quarter (rounded down) replaced by as many first characters of the next
    document by doc_id, or all it has; the first document follows the last. Takes ``doc_id`` and ``text``,
    NULL counting as empty; rows that share a doc_id follow each other in order of text, and rows without
    one come first. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and near_edited and
    near_next, the likeness (0 to 1) of the text's fingerprint to the edited copy's and the next text's.
    """

    def compare(batches) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for chunk in text_chunks(batches):
            rows = held + list(zip(chunk["doc_id"].to_pylist(), (t or "" for t in chunk["text"].to_pylist()), chunk["guest"].to_pylist()))
            held, texts, n = rows[-1:], [r[1] for r in rows], len(rows) - 1
            edited = [t[: len(t) - len(t) // 4] + after[: len(t) // 4] for t, after in zip(texts, texts[1:])]
            own, changed = winnow(texts, gram, window), winnow(edited, gram, window)
            here, later = own[0] < n, own[0] > 0
            columns = [
                [r[0] for r in rows[:n]],
                [len(t) for t in texts[:n]],
                [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                encode(n, *(x[here] for x in own)),
                encode(n, *changed),
                likeness(n, (own[0][here], own[1][here]), changed[:2]),
                likeness(n, (own[0][here], own[1][here]), (own[0][later] - 1, own[1][later])),
            ]
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
            yield batch.filter(pa.array([not r[2] for r in rows[:n]], pa.bool_()))

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return followed(documents.select("doc_id", "text")).mapInArrow(compare, schema)

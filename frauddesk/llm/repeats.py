"""Find windows of fixed length that occur earlier in the corpus, without moving unique text.

A window is ``width`` consecutive symbols (words or bytes) of one document. Consecutive windows with
the same minimiser, the smallest hash among their short grams, form one run. Equal windows have equal
minimisers, so repeats are found minimiser by minimiser:

1. every run is described by a few numbers (minimiser, hash of its whole content, place);
2. a run whose whole content occurred earlier is repeated throughout, and a run whose minimiser occurs
   with no other content is unique: neither has to be looked at again;
3. the few runs left over (the edges of copied passages) travel as packed text to the bucket of their
   minimiser, where sorting their windows shows exactly which of them occurred earlier.

Text without repeats therefore never leaves its document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frauddesk.llm.arrays import BYTE_CODES, Rolling, mix, sliding_min, text_chunks, utf8, whole_groups, windows_inside, word_hashes, word_spans
from frauddesk.plans.storage import new_run_folder

Symbols = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def words_of(data: np.ndarray, bounds: np.ndarray) -> Symbols:
    """Words as symbols: their hashes, the documents' bounds in words, first byte and end of each."""
    first, stop, of_document = word_spans(data, bounds)
    return word_hashes(data, first, stop), of_document, first, stop


def bytes_of(data: np.ndarray, bounds: np.ndarray) -> Symbols:
    """Bytes as symbols."""
    at = np.arange(len(data))
    return BYTE_CODES[data], bounds, at, at + 1


def hash_classes(_: np.ndarray, symbols: np.ndarray, width: int) -> np.ndarray:
    """Tell windows apart by a 64-bit hash; they are only compared within one 64-bit minimiser's bucket."""
    return Rolling(symbols).every(width)


@dataclass(frozen=True)
class Windows:
    """What a window is and how windows are told apart.

    ``symbols`` cuts text into symbols, ``width`` is the window's length in symbols, ``gram`` the length
    of the grams that minimisers are taken from, ``within_document`` whether a window also counts as
    repeated within its own document. ``classes`` gives every window of some text a number that is
    the same for equal windows only.
    """

    symbols: Callable[[np.ndarray, np.ndarray], Symbols]
    width: int
    gram: int
    within_document: bool
    classes: Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def runs(symbols: np.ndarray, bounds: np.ndarray, what: Windows) -> tuple[np.ndarray, ...]:
    """Maximal runs of windows sharing a minimiser.

    Returns document, first window, windows, minimiser, content hash, and whether the run may repeat
    itself: its minimiser starts one of its windows and still occurs in a later one.
    """
    rolling = Rolling(symbols)
    grams = mix(rolling.every(what.gram))
    least = sliding_min(grams, what.width - what.gram + 1)
    at = windows_inside(bounds, what.width)
    if not len(at):
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (least[at[1:]] != least[at[:-1]])
    heads = np.flatnonzero(new)
    first, count = at[heads], np.diff(np.append(heads, len(at)))
    early = grams[at] == least[at]
    early[np.append(heads[1:], len(at)) - 1] = False
    document = np.searchsorted(bounds, first, side="right") - 1
    return document, first - bounds[document], count, least[first], rolling.of(first, first + count + what.width - 1), np.logical_or.reduceat(early, heads)


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


_RUNS = pa.schema([("minimiser", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("periodic", pa.bool_())])
_PACKED = pa.schema([("minimiser", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("packed", pa.binary())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])


def _describe(what: Windows) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for chunk in text_chunks(batches):
            symbols, bounds, _, _ = what.symbols(*utf8(chunk["text"]))
            document, start, count, least, content, periodic = runs(symbols, bounds, what)
            ids = chunk["doc_id"].to_numpy(zero_copy_only=False)
            yield _batch(_RUNS, least.view(np.int64), content.view(np.int64), ids[document], start, count, periodic & what.within_document)

    return run


def _pack(what: Windows) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for chunk in text_chunks(batches):
            data, where = utf8(chunk["text"])
            symbols, bounds, first, stop = what.symbols(data, where)
            document, start, count, least, _, _ = runs(symbols, bounds, what)
            wanted = chunk["starts"]
            of = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            chosen = np.flatnonzero(np.isin(document << 32 | start, of << 32 | wanted.flatten().to_numpy().astype(np.int64)))
            document, start, count = document[chosen], start[chosen], count[chosen]
            begin = bounds[document] + start
            raw = data.tobytes()
            packed = [raw[a:b] for a, b in zip(first[begin].tolist(), stop[begin + count + what.width - 2].tolist())]
            ids = chunk["doc_id"].to_numpy(zero_copy_only=False)
            yield _batch(_PACKED, least[chosen].view(np.int64), ids[document], start, packed)

    return run


def _compare(what: Windows) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for group in whole_groups(batches, "minimiser", 2000):
            data, where = utf8(group["packed"])
            symbols, bounds, _, _ = what.symbols(data, where)
            at = windows_inside(bounds, what.width)
            row = np.searchsorted(bounds, at, side="right") - 1
            document = group["doc_id"].to_numpy()[row]
            start = group["start"].to_numpy()[row] + at - bounds[row]
            content = what.classes(data, symbols, what.width)[at]
            order = np.lexsort((start, document, content))
            content, document, start = content[order], document[order], start[order]
            new = np.ones(len(order), bool)
            new[1:] = content[1:] != content[:-1]
            repeated = ~new if what.within_document else document != document[np.flatnonzero(new)][np.cumsum(new) - 1]
            document, start = document[repeated], start[repeated]
            order = np.lexsort((start, document))
            document, start = document[order], start[order]
            new = np.ones(len(order), bool)
            new[1:] = (document[1:] != document[:-1]) | (np.diff(start) != 1)
            head = np.flatnonzero(new)
            yield _batch(_FOUND, document[head], start[head], np.diff(np.append(head, len(order))))

    return run


def repeated_windows(documents: DataFrame, what: Windows) -> DataFrame:
    """Windows of ``documents`` (doc_id, text) that occur earlier: doc_id and a list of (start, windows).

    Earlier means in a document with a smaller doc_id and, if ``what`` says so, earlier in the same
    document. Documents without repeats have no row. The run table is kept in the shared checkpoint
    folder, so a lost executor does not cost the passes before it.
    """
    spark = documents.sparkSession
    described = documents.mapInArrow(_describe(what), "minimiser long, content long, doc_id long, start int, windows int, periodic boolean")
    same = Window.partitionBy("minimiser", "content").orderBy("doc_id", "start")
    first = F.first(F.struct("doc_id", "start")).over(same)
    earlier = (first["doc_id"] != F.col("doc_id")) | (F.lit(what.within_document) & (first["start"] != F.col("start")))
    folder = new_run_folder(spark, "repeated-runs")
    (
        described.withColumn("varied", F.min("content").over(Window.partitionBy("minimiser")) != F.max("content").over(Window.partitionBy("minimiser")))
        .withColumn("repeated", earlier)
        .where("repeated OR varied OR periodic")
        .select("doc_id", "start", "windows", "repeated")
        .write.parquet(folder)
    )
    marked = spark.read.parquet(folder)
    edges = marked.where("NOT repeated").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    found = (
        documents.join(edges, "doc_id")
        .mapInArrow(_pack(what), "minimiser long, doc_id long, start int, packed binary")
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(_compare(what), "doc_id long, start int, windows int")
    )
    return marked.where("repeated").select("doc_id", "start", "windows").unionByName(found).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))


def covered(repeats: pa.Array, bounds: np.ndarray, width: int) -> np.ndarray:
    """Which symbols lie in a repeated window, from each document's list of (start, windows)."""
    change = np.zeros(int(bounds[-1]) + 1, np.int32)
    repeats = repeats.fill_null([]) if repeats.null_count else repeats
    inner = repeats.flatten()
    start = inner.field("start").to_numpy() + np.repeat(bounds[:-1], np.diff(repeats.offsets.to_numpy()))
    np.add.at(change, start, 1)
    np.add.at(change, start + inner.field("windows").to_numpy() + width - 1, -1)
    return np.cumsum(change[:-1]) > 0

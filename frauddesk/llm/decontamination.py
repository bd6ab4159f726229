"""Find and remove passages of benchmark items in training documents.

The words of all items of a block form one generalised suffix automaton. Each document's words are
streamed through it; the state tells, after every word, how long a passage ending there also stands in
some item, and in which. Only stretches whose neighbouring word pairs all occur in the items are
streamed: no window can reach beyond them, and clean text has next to none.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frauddesk.llm.arrays import LETTER_OR_DIGIT, LOWER, mix, text_chunks, utf8, word_hashes, word_spans

Found = tuple[int, int, frozenset[str]]


def benchmark_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the normalised words, the documents' bounds in words, first byte and end of each word.

    A-Z is lower-cased; words are runs of letters, digits and any character beyond ASCII.
    """
    data = LOWER[data]
    first, stop, of_document = word_spans(data, bounds, LETTER_OR_DIGIT)
    return word_hashes(data, first, stop), of_document, first, stop


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, each known by an item id.

    A window is ``window`` consecutive words of an item, or the whole item if it has fewer.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.whole: dict[int, dict[int, set[str]]] = {}
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        for item, words in items:
            state = 0
            for word in words:
                state = above = self.next[state][word]
                while above > 0 and item is not None and item not in self.items[above]:
                    self.items[above].add(item)
                    above = self.link[above]
            if len(words) < window:
                self.whole.setdefault(state, {}).setdefault(len(words), set()).update({item} - {None})
        self.shortest = min((min(window, len(words)) for _, words in items), default=0)
        self.words = np.unique(np.array([w for _, words in items for w in words], np.uint64))
        self.pairs = np.unique(pair_hashes(np.array([w for _, words in items for w in [*words, 0]], np.uint64)))

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.items.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached by ``word``, holding no string longer than one more than ``state``'s."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        copy = self._state(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = copy
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def stream(self, words: list[int]) -> Iterator[Found]:
        """Windows that end at each word: (index of the word, words in the longest window, items)."""
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state, matched = self.next[state][word], matched + 1
            longest, found, at = 0, set(), state
            while at > 0:
                if min(matched, self.length[at]) >= self.window > self.length[self.link[at]]:
                    longest = self.window
                    found |= self.items[at]
                for n, items in self.whole.get(at, {}).items():
                    if n <= matched:
                        longest = max(longest, n)
                        found |= items
                at = self.link[at]
            if longest:
                yield i, longest, frozenset(found)


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for every two neighbouring words."""
    return mix(words[:-1] * np.uint64(3) + mix(words[1:].copy()))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Membership in a small sorted set; a bit table settles nearly all misses."""
    table = np.zeros(1 << 16, bool)
    table[(known & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(table[(values & np.uint64(0xFFFF)).astype(np.int64)])
    found = np.zeros(len(values), bool)
    found[maybe] = np.isin(values[maybe], known)
    return found


def _stretches(words: np.ndarray, bounds: np.ndarray, automaton: ItemAutomaton) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches, each inside one document, that may hold a window."""
    known = np.flatnonzero(_among(words, automaton.words))
    if not len(known):
        return known, known
    joined = np.zeros(len(words), bool)  # with the word before
    joined[1:] = _among(pair_hashes(words), automaton.pairs)
    joined[bounds[:-1][bounds[:-1] < len(words)]] = False
    head = np.append(True, (np.diff(known) != 1) | ~joined[known[1:]])
    first = np.flatnonzero(head)
    begin, end = known[first], known[np.append(first[1:], len(known)) - 1] + 1
    long = end - begin >= automaton.shortest
    return begin[long], end[long]


_SCHEMA = "doc_id long, text string, n_words long, hits array<struct<start:int,stop:int>>, items array<string>"
_HITS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def _scan(shared):
    def run(batches):
        automaton = shared.value
        for chunk in text_chunks(batches):
            words, bounds, _, _ = benchmark_words(*utf8(chunk["text"]))
            hits, items = chunk["hits"].to_pylist(), chunk["items"].to_pylist()
            for a, b in zip(*(x.tolist() for x in _stretches(words, bounds, automaton))):
                row = int(np.searchsorted(bounds, a, side="right")) - 1
                for i, n, found in automaton.stream(words[a:b].tolist()):
                    start, stop = a + i + 1 - n - int(bounds[row]), a + i + 1 - int(bounds[row])
                    hits[row].append({"start": start, "stop": stop})
                    items[row] = sorted({*items[row], *found})
            merged = [_merge(h) if h else h for h in hits]
            yield pa.RecordBatch.from_arrays(
                [chunk["doc_id"], chunk["text"], pa.array(np.diff(bounds)), pa.array(merged, _HITS), pa.array(items, pa.list_(pa.string()))],
                names=["doc_id", "text", "n_words", "hits", "items"],
            )

    return run


def _merge(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Sorted disjoint spans covering the same words."""
    merged: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(dict(span))
    return merged


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window_words: int = 10, block_chars: int = 20_000_000) -> DataFrame:
    """Mark the words of ``documents`` (doc_id, text) inside any occurrence of a window of ``benchmark``
    (item_id, text).

    Returns doc_id, text, n_words, ``hits`` (disjoint word spans, end exclusive) and ``items`` (ids, as
    text, of the items whose windows occur). NULL texts have no words and items without words no
    windows; an item without an id is matched but not listed. Items are taken in blocks of about
    ``block_chars`` characters, so what is broadcast stays bounded however large the benchmark is;
    each further block is one more pass in the same stage, without a shuffle.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").distinct()
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    found = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.expr("CAST(array() AS array<struct<start:int,stop:int>>)").alias("hits"), F.expr("CAST(array() AS array<string>)").alias("items"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        words, bounds, _, _ = benchmark_words(*utf8(pa.array([r["text"] for r in rows], pa.string())))
        sequences = [(r["item_id"], words[a:b].tolist()) for r, a, b in zip(rows, bounds[:-1], bounds[1:])]
        found = found.mapInArrow(_scan(spark.sparkContext.broadcast(ItemAutomaton(sequences, window_words))), _SCHEMA)
    return found


def _cut(batches):
    for chunk in text_chunks(batches):
        data, where = utf8(chunk["text"])
        _, bounds, first, stop = benchmark_words(data, where)
        texts = chunk["text"].to_pylist()
        for row, hits in enumerate(chunk["hits"].to_pylist()):
            if hits:
                at, left = int(where[row]), []
                for hit in hits:
                    left.append(data[at : first[bounds[row] + hit["start"]]].tobytes())
                    at = int(stop[bounds[row] + hit["stop"] - 1])
                left.append(data[at : where[row + 1]].tobytes())
                texts[row] = b"".join(left).decode()
        yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window_words: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Remove benchmark passages from ``documents``: doc_id and the text that is left.

    Spans of hit words are cut out of a text; a document with more than ``max_coverage`` of its words
    hit is dropped, as little else would be left of it. Clean documents come back unchanged.
    """
    found = benchmark_hits(documents, benchmark, window_words)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.where(hit <= max_coverage * F.col("n_words")).mapInArrow(_cut, "doc_id long, text string")

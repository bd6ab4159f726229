"""NumPy kernels over Arrow text columns, shared by the operators that run inside Spark tasks.

Text is handled as the UTF-8 bytes of many documents laid end to end, with ``bounds`` giving where
each document starts; ``bounds`` has one entry more than there are documents. All hashes are
64-bit and depend on content only, so every task on every machine computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: Base of the rolling hash; any odd number has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: One random 64-bit code for each byte value.
BYTE_CODES = np.random.default_rng(20210101).integers(1, 2**64, 256, dtype=U64)
#: Bytes that belong to a word when words are runs of anything but space, tab and line breaks.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that belong to a word when words are runs of a-z, 0-9 and characters beyond ASCII.
LETTER_OR_DIGIT = np.zeros(256, bool)
LETTER_OR_DIGIT[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_powers = np.ones(1, U64)
_inverses = np.ones(1, U64)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 20, max_rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``max_bytes`` of text, at least one row each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, min(start + max_rows, int(np.searchsorted(total, before + max_bytes, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, min_rows: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of at least ``min_rows`` rows, never cutting a key."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        if rows >= min_rows:
            last = held[-1][key][-1].as_py()
            same = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
            if same:
                held.append(batch.slice(0, same))
            if same < len(keys):
                yield pa.Table.from_batches(held)
                held, rows, batch = [], 0, batch.slice(same)
            else:
                continue
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all values laid end to end, and their bounds; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each document the bounds of its words."""
    inside = in_word[data]
    begins, ends = inside.copy(), inside.copy()
    if len(data):
        starts = bounds[:-1][bounds[:-1] < len(data)]
        begins[1:] &= ~inside[:-1]
        begins[starts] = inside[starts]
        ends[:-1] &= ~inside[1:]
        stops = bounds[1:][bounds[1:] > 0] - 1
        ends[stops] = inside[stops]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is as good as random."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and their inverses modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 20)
        for_all = lambda base: np.cumprod(np.concatenate([[U64(1)], np.full(size - 1, base, U64)]), dtype=U64)
        _powers, _inverses = for_all(U64(BASE)), for_all(U64(pow(BASE, -1, 2**64)))
    return _powers[:n], _inverses[:n]


class Rolling:
    """Polynomial hashes of any run of a symbol sequence, from one pass of prefix sums."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        power, self.inverse = powers(n + 1)
        self.prefix = np.zeros(n + 1, U64)
        np.cumsum(symbols * power[:n], out=self.prefix[1:])

    def of(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of each run ``[first, stop)``."""
        return (self.prefix[stop] - self.prefix[first]) * self.inverse[first]

    def every(self, width: int) -> np.ndarray:
        """Hash of every run of ``width`` symbols."""
        n = max(len(self.prefix) - width, 0)
        return (self.prefix[width:] - self.prefix[:n]) * self.inverse[:n]


def word_hashes(data: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """64-bit hash of each word's bytes."""
    return mix(Rolling(BYTE_CODES[data]).of(first, stop))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum over every run of ``width`` values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def windows_inside(bounds: np.ndarray, width: int) -> np.ndarray:
    """Start of every run of ``width`` symbols that lies inside one document."""
    inside = np.ones(max(int(bounds[-1]) - width + 1, 0), bool)
    for stop in bounds[1:-1].tolist():
        inside[max(stop - width + 1, 0) : stop] = False
    return np.flatnonzero(inside)

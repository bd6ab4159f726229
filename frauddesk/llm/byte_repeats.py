"""Remove long byte strings that already occurred earlier in the corpus.

The corpus is parsed into phrases: a new phrase starts where the smallest rolling hash in reach changes,
so equal text is cut alike wherever it stands, and a phrase with no trigger cannot grow without bound.
Each distinct phrase (with the bytes that follow it, as far as a window reaches) is one entry of a
dictionary, and the parse says where it occurs. A phrase met again is settled by the parse alone, which
is what makes highly repetitive text cheap. Phrases that share a trigger but differ are settled by the
suffix array of the dictionary entries of that trigger; taken with the parse's places it lists equal
strings together in corpus order, the earliest first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from frauddesk.llm.arrays import text_chunks, utf8
from frauddesk.llm.repeats import Windows, bytes_of, covered, repeated_windows


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Rank of each key among the distinct keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]), dtype=np.uint64)[: len(keys)]
    return ranks


def suffix_ranks(data: np.ndarray, _: np.ndarray | None, width: int) -> np.ndarray:
    """Lexicographic rank of every suffix by its first ``width`` bytes; equal strings share a rank.

    Prefix doubling: ranks by eight bytes come from packed integers, and ranks by twice as many bytes
    from pairs of ranks. Suffixes shorter than ``width`` are padded with zero bytes.
    """
    n, span = len(data), min(8, width)
    padded = np.append(data, np.zeros(width, np.uint8)).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(span):
        keys = keys << np.uint64(8) | padded[i : i + n]
    ranks = _ranks(keys)
    while span < width:
        step = min(span, width - span)
        later = np.zeros(n, np.uint64)
        later[: max(n - step, 0)] = ranks[step:]
        ranks = _ranks(ranks << np.uint64(32) | later)
        span += step
    return ranks


def without_repeated_bytes(documents: DataFrame, window_bytes: int = 100, gram_bytes: int = 20) -> DataFrame:
    """Drop every byte covered by a string of ``window_bytes`` bytes that also starts earlier: in a
    document with a smaller doc_id, or earlier in the same document.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs) and ``kept``, the remaining bytes as binary, since a cut can
    fall inside a character. Strings never cross documents, overlapping ones count, and they are judged
    on the input, not on what is left of it. A NULL text is empty. A document without a doc_id keeps all
    its bytes and is earlier than no other.
    """
    what = Windows(bytes_of, window_bytes, gram_bytes, within_document=True, classes=suffix_ranks)
    texts = documents.select("doc_id", "text")

    def assemble(batches):
        for chunk in text_chunks(batches):
            data, bounds = utf8(chunk["text"])
            gone = covered(chunk["repeats"], bounds, window_bytes)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            starts = bounds[:-1][bounds[:-1] < len(data)]
            begins[starts] = gone[starts]
            removed, spans = (np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (gone, begins))
            left = np.append(0, np.cumsum(~gone))[bounds]
            raw = data[~gone].tobytes()
            kept = [raw[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [chunk["doc_id"], *(pa.array(x, pa.int64()) for x in (np.diff(bounds), removed, spans)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    found = repeated_windows(texts.where("text IS NOT NULL AND doc_id IS NOT NULL"), what)
    return texts.join(found, "doc_id", "left").mapInArrow(assemble, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

"""Remove long passages of words that already occurred in an earlier document."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from frauddesk.llm.arrays import text_chunks, utf8
from frauddesk.llm.repeats import Windows, covered, hash_classes, repeated_windows, words_of


def without_repeated_passages(documents: DataFrame, window_words: int = 50, gram_words: int = 6) -> DataFrame:
    """Drop every word covered by a window of ``window_words`` words that also starts in a document
    with a smaller doc_id.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Returns doc_id, n_words,
    n_removed and ``kept``, the kept words joined by single spaces. Words are runs of anything but
    space, tab and line breaks, taken unchanged; a NULL text has none. A document shorter than a
    window keeps all its words, as does one without a doc_id, which is also earlier than no other. Windows are
    judged on the input, not on what is left of it.
    """
    what = Windows(words_of, window_words, gram_words, within_document=False, classes=hash_classes)
    texts = documents.select("doc_id", "text")

    def assemble(batches):
        for chunk in text_chunks(batches):
            _, bounds, _, _ = words_of(*utf8(chunk["text"]))
            gone = covered(chunk["repeats"], bounds, window_words)
            removed = np.add.reduceat(np.append(gone, False), bounds[:-1], dtype=np.int64) * (np.diff(bounds) > 0)
            kept = []
            for text, a, b, n in zip(chunk["text"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), removed.tolist()):
                words = (text or "").encode().split()
                kept.append(b" ".join(compress(words, ~gone[a:b]) if n else words).decode())
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(np.diff(bounds)), pa.array(removed), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    found = repeated_windows(texts.where("text IS NOT NULL AND doc_id IS NOT NULL"), what)
    return texts.join(found, "doc_id", "left").mapInArrow(assemble, "doc_id long, n_words long, n_removed long, kept string")

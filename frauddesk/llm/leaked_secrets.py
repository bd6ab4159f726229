"""Find secrets in text with fixed patterns and with character models of random strings.

Assigned passwords and tokens, cloud access keys and long hexadecimal strings have fixed patterns. Other keys show by
their characters: a Markov chain of each kind of random string and one of ordinary identifiers say how likely
a long token is, and one far likelier as a random string is a secret. The chains are counted from labelled samples:
strings made at random, and the corpus itself without what the fixed patterns find.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frauddesk.llm.arrays import text_chunks, utf8, word_spans

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ORDINARY = "ordinary"
Span = tuple[int, int, int]  # start, index of the kind, end (exclusive), in code points
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("stop", pa.int32())]))

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]+")

_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_IN_TOKEN = np.zeros(256, bool)
_IN_TOKEN[list(_ALPHABET)] = True
#: Number of each character in the chains; 0 stands for the start and the end of a token.
_CODE = np.zeros(256, np.int64)
_CODE[list(_ALPHABET)] = np.arange(1, len(_ALPHABET) + 1)
_STATES = len(_ALPHABET) + 1
#: Shortest token that is learned from, and shortest that may be a secret without a fixed pattern.
_LEARNED, _JUDGED = 4, 16


def transitions(data: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of every step from one character to the next in each token, both ends included; and where the steps of
    each token start."""
    steps = stop - first + 1
    starts = np.append(0, np.cumsum(steps))
    after = np.append(_CODE[data], 0)[np.arange(starts[-1]) - np.repeat(starts[:-1] - first, steps)]
    after[starts[1:] - 1] = 0  # so each token starts from what ended the one before
    return np.append(0, after[:-1]) * _STATES + after, starts[:-1]


def pattern_spans(text: str, tokens: list[tuple[int, int]]) -> list[Span]:
    """Spans of the three fixed patterns, in order of start, then kind; ``tokens`` are the text's long tokens.

    Matches of one kind are taken leftmost first and do not overlap; one that is too short is dropped: an assigned
    value of under 6 characters, an access key of under 20, a hexadecimal string of under 24.
    """
    found = []
    if "=" in text or ":" in text:
        found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    for start, stop in tokens:  # the other kinds lie inside one token each
        for kind, pattern, least in ((1, _ACCESS, 20), (2, _HEX, 24)):
            if stop - start >= least:
                found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, start, stop) if m.end() - m.start() >= least]
    return sorted(found)


@dataclass(frozen=True)
class _Tokens:
    """Tokens of a chunk of texts: their bytes, their places in code points, and whether a fixed pattern met them."""

    data: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    met: np.ndarray


def _scan(chunk: pa.RecordBatch, least: int) -> tuple[_Tokens, dict[int, list[Span]]]:
    """Tokens of at least ``least`` characters, and the pattern spans of each text that has any."""
    data, bounds = utf8(chunk["text"])
    first, stop, of_text = word_spans(data, bounds, _IN_TOKEN)
    chosen = np.flatnonzero(stop - first >= least)
    first, stop, of_text = first[chosen], stop[chosen], np.searchsorted(chosen, of_text)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(of_text))
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    start = characters[first] - characters[bounds[text]]
    end, met = start + stop - first, np.zeros(len(first), bool)
    long, spans = np.flatnonzero(stop - first >= _JUDGED), {}
    long_of = np.searchsorted(long, of_text)
    for number, value in enumerate(chunk["text"].to_pylist()):
        own = long[long_of[number] : long_of[number + 1]]
        found = pattern_spans(value or "", list(zip(start[own].tolist(), end[own].tolist())))
        if found:
            spans[number] = found
            low, high = of_text[number], of_text[number + 1]
            for a, _, b in found:
                met[low + np.searchsorted(end[low:high], a, side="right") : low + np.searchsorted(start[low:high], b)] = True
    return _Tokens(data, first, stop, text, start, end, met), spans


@dataclass(frozen=True)
class TokenModel:
    """For each kind of random string, how much likelier it makes every step between characters than ordinary text does."""

    gains: np.ndarray

    def evidence(self, data: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Log-likelihood ratio of each token under the best kind of random string against ordinary text."""
        if not len(first):
            return np.zeros(0)
        steps, starts = transitions(data, first, stop)
        return np.max([np.add.reduceat(gain[steps], starts) for gain in self.gains], axis=0)


def random_strings(spark: SparkSession, count: int = 20_000, seed: int = 42) -> DataFrame:
    """Labelled samples (text, kind) of random strings: hexadecimal in both cases, base64, and letters with digits."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    base64 = F.base64(F.substring(F.unhex(digest), 1, 30))
    kinds = {"hex": digest, "upper hex": F.upper(digest), "base64": base64, "letters and digits": F.translate(base64, "+/", "")}
    pairs = F.array(*(F.struct(text.alias("text"), F.lit(kind).alias("kind")) for kind, text in kinds.items()))
    return spark.range(count).select(F.inline(pairs))


def fit_tokens(samples: DataFrame) -> TokenModel:
    """Count the chains from labelled samples (text, kind), where kind is ``ordinary`` or names a kind of random string.

    All tokens of all texts count, but for what fixed patterns find in ordinary ones. Only the counts of steps between
    characters, a few thousand for each kind, reach the driver. Every step starts with a count of one half.
    """

    def count(batches) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for chunk in text_chunks([batch]):
                tokens, _ = _scan(chunk, _LEARNED)
                kinds = np.array(chunk["kind"].to_pylist(), object)[tokens.text]
                for kind in set(kinds):
                    own = (kinds == kind) & ~(tokens.met & (kind == ORDINARY))
                    steps, _ = transitions(tokens.data, tokens.first[own], tokens.stop[own])
                    total[kind] = total.get(kind, 0) + np.bincount(steps, minlength=_STATES**2)
        for kind, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(seen)), pa.array(seen), pa.array(counts[seen])], names=["kind", "step", "n"])

    counted = samples.select("text", "kind").mapInArrow(count, "kind string, step long, n long").groupBy("kind", "step").sum("n").collect()
    counts = {kind: np.full(_STATES**2, 0.5) for kind in [ORDINARY, *sorted({r["kind"] for r in counted} - {ORDINARY})]}
    for kind, step, n in counted:
        counts[kind][step] += n
    chains = [np.log(c / np.repeat(c.reshape(_STATES, -1).sum(1), _STATES)) for c in counts.values()]
    return TokenModel(np.array([chain - chains[0] for chain in chains[1:]]))


def fit_secrets(documents: DataFrame, strings: DataFrame | None = None) -> TokenModel:
    """Learn what random strings look like from ``strings``, by default :func:`random_strings`, and what ordinary
    tokens look like from every text of ``documents``."""
    strings = random_strings(documents.sparkSession) if strings is None else strings
    return fit_tokens(strings.select("text", "kind").unionByName(documents.select("text", F.lit(ORDINARY).alias("kind"))))


def find_secrets(documents: DataFrame, model: TokenModel, least_evidence: float = 12.0) -> DataFrame:
    """Spans of secrets in every whole text: doc_id, ``base`` and ``spans``.

    Both are lists of (start, kind, stop) in code points, in order of start, then of ``KINDS``; ``base`` has the
    fixed patterns only. A further token of 16 or more characters, with letters and digits and clear of those,
    is ``random`` when its evidence reaches ``least_evidence``: by the chains, fewer than one ordinary token in
    40,000 does. A NULL text is empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    digit = np.zeros(256, bool)
    digit[0x30:0x3A] = True

    def find(batches) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            tokens, spans = _scan(chunk, _JUDGED)
            digits = np.append(0, np.cumsum(digit[tokens.data]))
            digits = digits[tokens.stop] - digits[tokens.first]
            free = np.flatnonzero(~tokens.met & (digits > 0) & (digits < tokens.stop - tokens.first))
            secret = free[shared.value.evidence(tokens.data, tokens.first[free], tokens.stop[free]) >= least_evidence]
            every = {number: list(found) for number, found in spans.items()}
            for number, start, end in zip(*(x[secret].tolist() for x in (tokens.text, tokens.start, tokens.end))):
                every.setdefault(number, []).append((start, 3, end))
            rows = range(chunk.num_rows)
            named = lambda found: [{"start": a, "kind": KINDS[k], "stop": b} for a, k, b in sorted(found)]
            columns = [pa.array([named(side.get(row, ())) for row in rows], _SPANS) for side in (spans, every)]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], *columns], names=["doc_id", "base", "spans"])

    span = "array<struct<start:int,kind:string,stop:int>>"
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id long, base {span}, spans {span}")

"""Find personal data with fixed patterns and a weakly supervised span classifier.

E-mail addresses, IP addresses, payment cards and phone numbers have fixed patterns. Credentials do
not, so long tokens mixing letters and digits are candidates, and three labelers vote on each: a pattern
of its shape, a word list for what stands before it, and the signs around it. Votes are counted over all
documents; expectation-maximisation estimates from the counts how reliable each labeler is, and its
beliefs train a logistic classifier on the candidate's features, which decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frauddesk.llm.arrays import text_chunks, utf8, word_spans

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[int, int, int]  # start, index of the kind, end (exclusive), in code points

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]")

#: Words that announce a credential, and words that announce a harmless identifier.
SECRET_WORDS = frozenset("token key apikey api secret password passwd pwd bearer credential credentials auth access private".split())
HARMLESS_WORDS = frozenset("commit sha md5 checksum digest hash version isbn doi uuid build revision".split())
#: Shapes of generated credentials.
_SECRET_SHAPE = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9_-]{20,}")
_BEFORE = re.compile(r"[^\W_]+")
_IN_TOKEN = np.zeros(256, bool)
_IN_TOKEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), ord("_"), ord("-")]] = True
_LEAST_TOKEN = 16


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".")
        start = run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str, digits: bool = True) -> list[Span]:
    """Spans of the four fixed patterns, in order of start, then kind.

    Matches of one kind are taken leftmost first and do not overlap; one that fails its check (parts of an
    address up to 255, 14 to 19 digits and the Luhn sum of a card, 10 to 15 digits of a phone) is dropped.
    """
    found = [(a, 0, b) for a, b in _emails(text)]
    if digits:
        found += [(a, 1, b) for a, b in _addresses(text)]
        for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for match in pattern.finditer(text):
                number = "".join(_DIGITS.findall(match[0])) if match.end() - match.start() >= least else ""
                if least <= len(number) <= most and (kind == 3 or _luhn(number)):
                    found.append((match.start(), kind, match.end()))
    return sorted(found)


def _candidates(chunk: pa.RecordBatch) -> tuple[list[str], np.ndarray, dict[int, list[tuple[int, int]]]]:
    """Texts, digits in each, and per document the long tokens that mix letters and digits."""
    data, bounds = utf8(chunk["text"])
    first, stop, of_document = word_spans(data, bounds, _IN_TOKEN)
    digits = np.append(0, np.cumsum((data >= 0x30) & (data < 0x3A)))
    long = np.flatnonzero(stop - first >= _LEAST_TOKEN)
    count = digits[stop[long]] - digits[first[long]]
    long = long[(count > 0) & (count < stop[long] - first[long])]
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    tokens: dict[int, list[tuple[int, int]]] = {}
    for document, token in zip((np.searchsorted(of_document, long, side="right") - 1).tolist(), long.tolist()):
        base = characters[bounds[document]]
        tokens.setdefault(document, []).append((int(characters[first[token]] - base), int(characters[stop[token]] - base)))
    return [text or "" for text in chunk["text"].to_pylist()], np.diff(digits[bounds]), tokens


def describe(text: str, start: int, end: int) -> tuple[tuple[int, int, int], tuple[int, int, int, int]]:
    """Votes of the three labelers (1 secret, 0 harmless, -1 no opinion) and features of a candidate."""
    token, before = text[start:end], text[max(start - 40, 0) : start]
    near = {w.lower() for w in _BEFORE.findall(before)[-3:]}
    listed = 1 if near & SECRET_WORDS else 0 if near & HARMLESS_WORDS else -1
    sign = before.rstrip(" \"'`")[-1:]
    around = 1 if sign and sign in "=:" else 0 if sign and sign in "/?&#." else -1
    shape = 1 if _SECRET_SHAPE.fullmatch(token) else 0 if "-" in token or len(token) < 20 else -1
    share = sum(c.isdigit() for c in token) * 4 // len(token)
    quoted = int(before[-1:] in "\"'`" and before != "")
    return (shape, listed, around), (min(len(token) // 8, 8), share, quoted, "=:/?&#.".find(sign) + 1 if sign else 0)


@dataclass(frozen=True)
class SecretModel:
    """Logistic weights of one-hot features, and the labelers' estimated reliabilities."""

    weights: dict[tuple[int, int], float]
    reliability: tuple[float, ...]

    def probability(self, features: tuple[int, ...]) -> float:
        score = self.weights.get((-1, 0), -10.0) + sum(self.weights.get((i, f), 0.0) for i, f in enumerate(features))
        return float(0.5 * (1 + np.tanh(score / 2)))


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Beliefs that each vote pattern marks a secret, and each labeler's accuracy where it votes.

    Expectation-maximisation from majority votes; accuracies are smoothed by two right votes and one
    wrong, so a labeler starts out better than chance.
    """
    voted = votes >= 0
    belief = (1 + (votes == 1).sum(1)) / (2 + voted.sum(1))
    accuracy = np.full(votes.shape[1], 0.7)
    for _ in range(rounds):
        right = np.where(votes == 1, belief[:, None], 1 - belief[:, None]) * voted * counts[:, None]
        accuracy = np.clip((right.sum(0) + 2) / ((voted * counts[:, None]).sum(0) + 3), 0.05, 0.99)
        prior = np.clip((belief @ counts + 1) / (counts.sum() + 2), 0.01, 0.99)
        odds = np.log(accuracy / (1 - accuracy))
        score = np.log(prior / (1 - prior)) + np.where(voted, np.where(votes == 1, odds, -odds), 0).sum(1)
        belief = 0.5 * (1 + np.tanh(score / 2))
    return belief, accuracy


def fit_secrets(documents: DataFrame, steps: int = 400) -> SecretModel:
    """Learn which long tokens are credentials from the votes on every candidate of ``documents``.

    Candidates are counted by votes and features on the cluster; the driver sees one row for each
    combination, a few thousand at most.
    """

    def votes(batches) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            texts, _, tokens = _candidates(chunk)
            rows = [sum(describe(texts[d], a, b), ()) for d, spans in tokens.items() for a, b in spans]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32()))], names=["row"])

    counted = documents.select("text").mapInArrow(votes, "row array<int>").groupBy("row").count().orderBy("row").collect()
    if not counted:
        return SecretModel({}, ())
    rows, counts = np.array([r["row"] for r in counted]), np.array([float(r["count"]) for r in counted])
    belief, accuracy = estimate(rows[:, :3], counts)
    names = sorted({(i, int(v)) for i in range(rows.shape[1] - 3) for v in rows[:, 3 + i]})
    x = np.array([[1.0] + [float(r[3 + i] == v) for i, v in names] for r in rows])
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(steps):
        guess = 0.5 * (1 + np.tanh(x @ weights / 2))
        curve = (x * (share * guess * (1 - guess))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        step = np.linalg.solve(curve, x.T @ (share * (guess - belief)) + 1e-3 * weights)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return SecretModel(dict(zip([(-1, 0), *names], weights.tolist())), tuple(accuracy.tolist()))


def _spans(model: SecretModel, chunk: pa.RecordBatch) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Text, pattern spans and all spans of each document."""
    texts, digits, tokens = _candidates(chunk)
    for document, text in enumerate(texts):
        base = pattern_spans(text, bool(digits[document])) if digits[document] or "@" in text else []
        added = [
            (a, 4, b)
            for a, b in tokens.get(document, ())
            if not any(s < b and a < e for s, _, e in base) and model.probability(describe(text, a, b)[1]) >= 0.5
        ]
        yield text, base, sorted(base + added)


def find_personal_data(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Spans of personal data in every whole text: doc_id, ``base`` and ``spans``.

    Both are lists of (start, kind, stop) in code points, in order of start, then of ``KINDS``; ``base`` has
    the fixed patterns only. A NULL text is empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("stop", pa.int32())]))
    named = lambda spans: [{"start": a, "kind": KINDS[k], "stop": b} for a, k, b in spans]

    def find(batches) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found = [(named(base), named(spans)) for _, base, spans in _spans(shared.value, chunk)]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], *(pa.array([f[i] for f in found], kind) for i in (0, 1))], names=["doc_id", "base", "spans"])

    span = "array<struct<start:int,kind:string,stop:int>>"
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id long, base {span}, spans {span}")


def redact(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Replace every span of personal data by its kind in angle brackets: doc_id and text.

    Overlapping spans become one, named for the first. Texts without personal data, NULL included, come
    back unchanged.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def replace(batches) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            texts = chunk["text"].to_pylist()
            for row, (text, _, spans) in enumerate(_spans(shared.value, chunk)):
                if spans:
                    parts, at = [], 0
                    for start, kind, stop in spans:
                        if start >= at:
                            parts += [text[at:start], f"<{KINDS[kind]}>"]
                        at = max(at, stop)
                    texts[row] = "".join([*parts, text[at:]])
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return documents.select("doc_id", "text").mapInArrow(replace, "doc_id long, text string")

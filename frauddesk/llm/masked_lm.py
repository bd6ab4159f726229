"""Score documents by masked pseudo-likelihood under a bidirectional window network.

Every word is predicted from the words on both sides of it, in two levels: first its class, then its cell
within the class. The most frequent words have a cell of their own. Each of the others shares one with the
words of equal hash, and takes the part of the cell's probability that its count in the corpus gives it. The
counts of all words stay in a Spark table, which grows with the corpus and is joined to the rare words only.
The sum of the log-probabilities of a document's words is its score; its mean compares documents of any length.

Training is data-parallel: in each round every task starts from the same weights, runs gradient steps over
the documents of its partition, and the tasks' weights are averaged on the cluster by the words they saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frauddesk.llm.arrays import LETTER_OR_DIGIT, LOWER, mix, text_chunks, utf8, word_hashes, word_spans
from frauddesk.plans.storage import new_run_folder

#: Classes, and cells of each: first those of one frequent word, then those that rare words share.
CLASSES, OWN, SHARED = 64, 48, 16
FREQUENT, RARE = CLASSES * OWN, CLASSES * SHARED
#: Words seen as context: the most frequent ones, hash classes of the others, and a document's edge.
CONTEXT, CONTEXT_WORDS = 1024, 768
#: Places around the predicted word, and size of the hidden layer.
PLACES, HIDDEN = (-2, -1, 1, 2), 24
#: Words in one gradient step, and scored at once.
_BATCH, _SCORED = 8192, 2048
#: Weights that travel in one row when the tasks' weights are averaged.
_BLOCK = 2048


def words_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z lower-cased, and the documents' bounds in words."""
    data = LOWER[data]
    first, stop, of_document = word_spans(data, bounds, LETTER_OR_DIGIT)
    return word_hashes(data, first, stop).view(np.int64), of_document


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Shares of each row in proportion to 2 ** score, taken as linear between whole scores.

    That curve rises like the exact one and is never off by more than a sixteenth, but takes no call of ``exp``: the
    scaled score is the bit pattern of the result. Scores count up to 60 either way.
    """
    scores += 127
    np.clip(scores, 67, 187, out=scores)
    scores *= np.float32(1 << 23)
    powers = scores.astype(np.int32).view(np.float32)
    powers /= np.einsum("ij->i", powers)[:, None]
    return powers


@dataclass(frozen=True)
class WindowNetwork:
    """Frequent words in order of their hashes with their ranks, and the weights; its size is fixed."""

    frequent: np.ndarray
    rank: np.ndarray
    inner: np.ndarray  # place, context word, hidden
    outer: np.ndarray  # hidden and bias, class
    cells: np.ndarray  # class, hidden and bias, cell

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class and cell of every word, and what it is as context."""
        code = words & (RARE - 1)
        kind, cell, seen = code % CLASSES, OWN + code // CLASSES, CONTEXT_WORDS + (words >> 20) % (CONTEXT - CONTEXT_WORDS - 1)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
            own = np.flatnonzero(self.frequent[at] == words)
            rank = self.rank[at[own]]
            kind[own], cell[own] = rank % CLASSES, rank // CLASSES
            seen[own] = np.where(rank < CONTEXT_WORDS, rank, seen[own])
        return kind.astype(np.int16), cell, seen.astype(np.int16)

    def contexts(self, seen: np.ndarray, bounds: np.ndarray, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Context word at every place around each chosen word; the last number stands for a document's edge."""
        margin = max(PLACES)
        at = np.arange(len(seen)) + margin * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
        spaced = np.full(len(seen) + margin * len(bounds), CONTEXT - 1, np.int16)
        spaced[at] = seen
        return np.stack([np.take(spaced, at[chosen] + place) for place in PLACES])

    def forward(self, contexts: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """Hidden layer with a bias column, probabilities of classes and of the cells in the class ``kind``.

        ``kind`` must ascend; the runs of equal classes come last.
        """
        hidden = np.ones((len(kind), HIDDEN + 1), np.float32)
        total = np.take(self.inner[0], contexts[0], 0)
        for table, context in zip(self.inner[1:], contexts[1:]):
            total += np.take(table, context, 0)
        np.tanh(total, out=hidden[:, :HIDDEN])
        edges = np.searchsorted(kind, np.arange(CLASSES + 1)).tolist()
        runs = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        inside = np.empty((len(kind), OWN + SHARED), np.float32)
        for k, run in runs:
            np.matmul(hidden[run], self.cells[k], out=inside[run])
        return hidden, _softmax(hidden @ self.outer), _softmax(inside), runs

    def learn(self, kind: np.ndarray, cell: np.ndarray, contexts: np.ndarray, rate: float) -> None:
        """One gradient step on a batch of words, in place."""
        order = np.argsort(kind, kind="stable")
        kind, cell, contexts = kind[order], cell[order], contexts[:, order]
        hidden, wrong, inside, runs = self.forward(contexts, kind)
        every = np.arange(len(kind))
        wrong[every, kind] -= 1
        inside[every, cell] -= 1
        back = wrong @ self.outer[:HIDDEN].T
        self.outer[:] -= rate / len(kind) * (hidden.T @ wrong)
        for k, run in runs:
            weights = self.cells[k]
            back[run] += inside[run] @ weights[:HIDDEN].T
            # a class seen a few times in the batch moves by less than its mean gradient
            weights -= rate / (run.stop - run.start + 200) * (hidden[run].T @ inside[run])
        back *= 1 - hidden[:, :HIDDEN] ** 2
        for table, context in zip(self.inner, contexts):
            count = np.bincount(context, minlength=CONTEXT)
            order = np.argsort(context, kind="stable")
            heads = np.flatnonzero(count)
            # frequent context words move by their mean gradient, rare ones by less
            table[heads] -= rate * np.add.reduceat(np.take(back, order, 0), np.cumsum(count)[heads] - count[heads]) / (count[heads, None] + np.float32(20))

    def learn_texts(self, data: np.ndarray, bounds: np.ndarray, turn: int, rounds: int, rate: float) -> int:
        """Learn from the words that fall to this turn of ``rounds``; returns how many those were.

        Words are dealt by a hash of their place, so that no turn gets always the same words of a repeated phrase.
        """
        words, bounds = words_of(data, bounds)
        kind, cell, seen = self.places(words)
        dealt = np.flatnonzero(mix(np.arange(1, len(words) + 1, dtype=np.uint64)) % np.uint64(rounds) == turn)
        contexts, kind, cell = self.contexts(seen, bounds, dealt), kind[dealt], cell[dealt]
        for a in range(0, len(kind), _BATCH):
            self.learn(kind[a : a + _BATCH], cell[a : a + _BATCH], contexts[:, a : a + _BATCH], rate)
        return len(kind)

    def log_probabilities(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of every word's cell given its neighbours, and whether rare words share the cell."""
        kind, cell, seen = self.places(words)
        contexts, found = self.contexts(seen, bounds), np.zeros(len(words))
        by_kind = np.argsort(kind, kind="stable")  # a batch then has few classes
        for a in range(0, len(words), _SCORED):
            order = by_kind[a : a + _SCORED]
            _, classes, inside, _ = self.forward(contexts[:, order], kind[order])
            every = np.arange(len(order))
            found[order] = np.log(np.maximum(classes[every, kind[order]] * inside[every, cell[order]], 1e-24))
        return found, cell >= OWN

    def weights(self) -> np.ndarray:
        return np.concatenate([self.inner.ravel(), self.outer.ravel(), self.cells.ravel()])

    def with_weights(self, flat: np.ndarray) -> WindowNetwork:
        """A network of the same words with its own copy of other weights."""
        a, b = self.inner.size, self.inner.size + self.outer.size
        parts = zip((flat[:a], flat[a:b], flat[b:]), (self.inner, self.outer, self.cells))
        return replace(self, **dict(zip(("inner", "outer", "cells"), (part.reshape(old.shape).astype(np.float32) for part, old in parts))))


@dataclass(frozen=True)
class LanguageModel:
    """The network, the count of every word of the corpus, and the log of each shared cell's total count."""

    network: WindowNetwork
    vocabulary: DataFrame
    log_totals: np.ndarray


def count_words(documents: DataFrame) -> DataFrame:
    """Every word of the corpus, as its 64-bit hash, and its count: word, n."""

    def count(batches) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, max_bytes=1 << 22):
            found = np.unique(words_of(*utf8(chunk["text"]))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found)], names=["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def new_network(words: np.ndarray, counts: np.ndarray, totals: np.ndarray, seed: int) -> WindowNetwork:
    """A network that knows the counts of frequent words and shared cells, and nothing of neighbours yet."""
    mass = np.full((OWN + SHARED, CLASSES), 1e-6)
    mass.reshape(-1)[: len(counts)] = counts
    mass[OWN:] = totals.reshape(SHARED, CLASSES)
    order = np.argsort(words)
    inner = np.random.default_rng(seed).normal(0, 0.1, (len(PLACES), CONTEXT, HIDDEN)).astype(np.float32)
    outer = np.zeros((HIDDEN + 1, CLASSES), np.float32)
    outer[HIDDEN] = np.log2(mass.sum(0) / mass.sum())
    cells = np.zeros((CLASSES, HIDDEN + 1, OWN + SHARED), np.float32)
    cells[:, HIDDEN] = np.log2(mass / mass.sum(0)).T
    return WindowNetwork(words[order], order, inner, outer, cells)


def _averaged(batches) -> Iterator[pa.RecordBatch]:
    """Sum the tasks' blocks of weights, each times the words that the task saw."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, seen, weights in zip(*(batch[name].to_pylist() for name in ("block", "seen", "weights"))):
            totals[block] = totals.get(block, 0) + np.append(np.frombuffer(weights, np.float32) * float(seen), seen)
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array([t.tobytes() for t in totals.values()])], names=["block", "total"])


def train_network(documents: DataFrame, rounds: int = 2, rate: float = 2.0, seed: int = 5) -> LanguageModel:
    """Train on ``text`` of all documents; NULL texts have no words.

    Every word is learned from once: the words are dealt out over the ``rounds``, each with its whole
    context. The word counts are written under the shared folder and grow with the input, as does the number
    of tasks whose weights are averaged; what reaches the driver has a fixed size.
    """
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "word-counts")
    count_words(documents).write.parquet(folder)
    vocabulary = spark.read.parquet(folder)
    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words, counts = (top[name].to_numpy() for name in ("word", "n"))
    by_code = vocabulary.groupBy(F.pmod("word", F.lit(RARE)).alias("code")).agg(F.sum(F.col("n") + 0.5).alias("n")).toArrow()
    totals = np.full(RARE, 0.5)  # the half is for words that the corpus lacks
    totals[by_code["code"].to_numpy()] += by_code["n"].to_numpy()
    totals = np.maximum(totals - np.bincount(words & (RARE - 1), counts + 0.5, RARE), 0.5)
    network = new_network(words, counts, totals, seed)
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(network)

        def learn(batches, shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            local = shared.value.with_weights(shared.value.weights())
            seen = sum(local.learn_texts(*utf8(chunk["text"]), turn, rounds, rate) for chunk in text_chunks(batches))
            if seen:
                flat = local.weights()
                blocks = [flat[a : a + _BLOCK].tobytes() for a in range(0, len(flat), _BLOCK)]
                task = [TaskContext.get().partitionId()] * len(blocks)
                yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks))), pa.array(task), pa.array([seen] * len(blocks)), pa.array(blocks)], names=["block", "task", "seen", "weights"])

        learned = documents.select("text").mapInArrow(learn, "block long, task long, seen long, weights binary")
        summed = learned.repartition("block").sortWithinPartitions("block", "task").mapInArrow(_averaged, "block long, total binary").collect()
        if summed:
            blocks = [np.frombuffer(row["total"]) for row in sorted(summed, key=lambda row: row["block"])]
            network = network.with_weights(np.concatenate([block[:-1] / block[-1] for block in blocks]))
    return LanguageModel(network, vocabulary, np.log(totals))


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every whole text: doc_id, n_tokens, log_likelihood (the sum over its words) and mean_log_likelihood.

    A text without words, or NULL, has a sum of 0 and no mean. Rows may repeat or lack a doc_id. Only rare words are
    joined to the table of counts, so none of them holds more than a small part of the rows.
    """
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "word-scores")
    shared = spark.sparkContext.broadcast((model.network, model.log_totals))

    def score(batches) -> Iterator[pa.RecordBatch]:
        network, log_totals = shared.value
        for chunk in text_chunks(batches):
            words, bounds = words_of(*utf8(chunk["text"]))
            found, rare = network.log_probabilities(words, bounds)
            found[rare] -= log_totals[words[rare] & (RARE - 1)]
            total = np.diff(np.append(0.0, np.cumsum(found))[bounds])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare))[bounds].astype(np.int32)), pa.array(words[rare]))
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(np.diff(bounds)), pa.array(total), lists], names=["doc_id", "n_tokens", "score", "rare"])

    rows = documents.select("doc_id", "text").mapInArrow(score, "doc_id long, n_tokens long, score double, rare array<long>")
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    counted = rows.select("row", F.explode("rare").alias("word")).join(model.vocabulary.hint("merge"), "word", "left")
    shares = counted.groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(0)) + 0.5)).alias("share"))
    scored = rows.join(shares.hint("merge"), "row", "left").select("doc_id", "n_tokens", (F.col("score") + F.coalesce("share", F.lit(0.0))).alias("log_likelihood"))
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))

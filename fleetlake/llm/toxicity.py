"""Scores texts for toxicity with a factorization machine over hashed words.

The machine adds a weight for each word of a text and, through a few hidden factors per
word, a weight for every pair of its words, so an insult next to a mention of a group can
count for more than either alone. Most words get no weight at all.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import map_steps, row_of, split_words, sums

# Labelled documents to learn from at most; they are chosen by a hash of their ids.
SAMPLE_ROWS = 20_000
HASH_BITS, FACTORS, MIN_DOCS = 24, 4, 5


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """text and ``label`` of at most ``rows`` labelled documents, the same ones each time."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", F.col("_label").alias(label)))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of the distinct words of each text, in lower case and without marks around them."""
    words = split_words(texts)
    plain = pc.utf8_trim(pc.utf8_lower(words.distinct), string.punctuation).to_pylist()
    of = np.fromiter((zlib.crc32(w.encode()) >> 32 - HASH_BITS for w in plain), np.int64, len(plain))
    pairs = (row_of(words.bounds) << HASH_BITS) | of[words.codes]
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs & (1 << HASH_BITS) - 1, np.searchsorted(pairs, np.arange(len(words.bounds)) << HASH_BITS)


def numbered(values: np.ndarray, step: int = 1 << 18) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct, counts, numbers): the distinct values in ascending order, how often each occurs and which one stands at each place.

    Numbers are 32-bit and found step by step, as the driver holds the words of all labelled texts at once.
    """
    distinct, counts = np.unique(values, return_counts=True)
    numbers = np.empty(len(values), np.int32)
    for a in range(0, len(values), step):
        numbers[a:a + step] = np.searchsorted(distinct, values[a:a + step])
    return distinct, counts, numbers


def kept_bounds(keep: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bounds of the texts once only the marked elements are left."""
    sizes = (np.count_nonzero(keep[a:b]) for a, b in pairwise(bounds))
    return np.concatenate([[0], np.cumsum(np.fromiter(sizes, np.int64, len(bounds) - 1))])


class FactorizationMachine(NamedTuple):
    """``words`` are the hashes with a weight, ascending."""

    bias: float
    words: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of the label for each text."""
        if not len(self.words):
            return np.full(len(bounds) - 1, 1 / (1 + np.exp(-self.bias)))
        at = np.searchsorted(self.words, hashes).clip(0, len(self.words) - 1)
        known = self.words[at] == hashes
        at, bounds = at[known], np.concatenate([[0], np.cumsum(known)])[bounds]
        return 1 / (1 + np.exp(-np.clip(self._sum(at, bounds)[0], -30, 30)))

    def _sum(self, at: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = self.factors[at]
        total = np.stack([sums(own[:, k], bounds) for k in range(own.shape[1])], 1)
        square = sums((own ** 2).sum(1), bounds)
        return self.bias + sums(self.weights[at], bounds) + ((total ** 2).sum(1) - square) / 2, total


def learn(hashes: np.ndarray, bounds: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 200, rate: float = 0.1,
          sparse: float = 1e-3, decay: float = 1e-3, seed: int = 5) -> FactorizationMachine:
    """Fits the machine by adaptive gradient steps; ``sparse`` pulls word weights to 0, ``decay`` the factors.

    Words found in fewer than ``MIN_DOCS`` texts are left out. Without both labels the score is constant.
    """
    words, counts, at = numbered(hashes)
    often = counts >= MIN_DOCS
    keep = often[at]
    at, bounds = (np.cumsum(often, dtype=np.int32) - 1)[at[keep]], kept_bounds(keep, bounds)
    words, random = words[often], np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorizationMachine(float(np.log(share / (1 - share))), words, np.zeros(len(words)),
                                 random.normal(0, 0.01, (len(words), FACTORS)))
    if not 0 < labels.sum() < len(labels):
        return model._replace(words=words[:0], weights=model.weights[:0], factors=model.factors[:0])
    bias, bias_seen, seen = model.bias, 1.0, (np.full(len(words), 1e-3), np.full((len(words), FACTORS), 1e-3))
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for a in range(0, len(order), batch):
            docs = order[a:a + batch]
            size = (bounds[1:] - bounds[:-1])[docs]
            own = np.concatenate([[0], np.cumsum(size)])
            mine = at[np.repeat(bounds[docs] - own[:-1], size) + np.arange(own[-1])]
            model = model._replace(bias=bias)
            value, total = model._sum(mine, own)
            error = (1 / (1 + np.exp(-np.clip(value, -30, 30))) - labels[docs]) / len(docs)
            bias_seen += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_seen)
            doc = np.repeat(np.arange(len(docs)), size)
            step = np.bincount(mine, weights=error[doc], minlength=len(words))
            seen[0][:] += step ** 2
            pace = rate / np.sqrt(seen[0])
            moved = model.weights - pace * step
            model.weights[:] = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparse, 0)
            for k in range(FACTORS):
                slope = error[doc] * (total[doc, k] - model.factors[mine, k])
                step = np.bincount(mine, weights=slope, minlength=len(words)) + decay * model.factors[:, k]
                seen[1][:, k] += step ** 2
                model.factors[:, k] -= rate * step / np.sqrt(seen[1][:, k])
    used = (model.weights != 0) | (np.abs(model.factors).max(1) > 0.02)
    return FactorizationMachine(bias, words[used], model.weights[used], model.factors[used])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Learns from at most ``rows`` labelled documents, whose hashed words the driver gathers.

    Copies would count as often as they occur, so one of each group of copies is kept.
    """
    def run(step):
        hashes, bounds = hashed_words(step.column("text"))
        return pa.RecordBatch.from_arrays(
            [step.column(label).cast(pa.int32()), step.column("doc_id").cast(pa.int64()),
             pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(hashes.astype(np.int32)))], ["label", "doc_id", "words"])

    found = map_steps(labelled_sample(docs, labels, label, rows), "text", run, "label int, doc_id long, words array<int>")
    table = found.toArrow().sort_by("doc_id")
    lists = table["words"].combine_chunks()
    bounds, target = lists.offsets.to_numpy().astype(np.int64), table["label"].to_numpy().astype(float)
    # Numbered from 0, the words need a count each, not one for every possible hash.
    words, counts, numbers = numbered(lists.flatten().to_numpy())
    del table, lists
    pa.default_memory_pool().release_unused()
    numbers, bounds, target = _without_copies(numbers, counts, bounds - bounds[0], target)
    return learn(words[numbers], bounds, target)


def _without_copies(words: np.ndarray, counts: np.ndarray, bounds: np.ndarray,
                    labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaves out texts that share half of their ten rarest words with one earlier text."""
    keep, owner = np.ones(len(labels), bool), {}
    for k in range(len(labels)):
        own = words[bounds[k]:bounds[k + 1]]
        own = own[counts[own] > 1]
        rare = own[np.argsort(counts[own], kind="stable")[:10]].tolist()
        shared = Counter(owner[w] for w in rare if w in owner).most_common(1)
        keep[k] = not shared or shared[0][1] < 5
        for w in rare:
            owner.setdefault(w, k)
    inner = np.repeat(keep, np.diff(bounds))
    return words[inner], np.concatenate([[0], np.cumsum(np.diff(bounds)[keep])]), labels[keep]


def score(docs: DataFrame, model: FactorizationMachine, column: str = "score") -> DataFrame:
    """``docs`` with the probability of the label, 0 to 1, for each text; null and empty texts get the general share."""
    kinds = [(c, t) for c, t in docs.dtypes if c != column]

    def run(step):
        found = model.score(*hashed_words(step.column("text")))
        return pa.RecordBatch.from_arrays([*(step.column(c) for c, _ in kinds), pa.array(found)], [*(c for c, _ in kinds), column])

    return map_steps(docs.drop(column), "text", run, ", ".join(f"`{c}` {t}" for c, t in [*kinds, (column, "double")]))

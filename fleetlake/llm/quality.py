"""Judges document quality by gradient-boosted trees over statistics of the text.

The trees are flattened into arrays of nodes, so that a batch of documents walks them in
step. Chosen statistics are monotone: more repetition or more symbols never help a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetlake.llm.toxicity import labelled_sample
from fleetlake.llm.words import map_steps, mix, row_of, split_words, sums

SYMBOLS, BLANKS, WINDOW = b"#*$%&|<>", b" \t\n\x0b\x0c\r", 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Whether a statistic may only lower (-1) or only raise (1) the score, or both (0).
FEATURES = {"log_words": 0, "word_length": 0, "symbols_per_word": -1, "dup_lines_per_line": -1, "repeated_words": -1,
            "distinct_words": 0, "words_per_line": 0, "letters": 1, "upper_case": 0, "digits": 0, "line_ends": 0}


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns ``COUNTS`` of each text, then those of ``FEATURES``; a null text counts as empty.

    word_chars are the characters in words, n_symbols those of ``SYMBOLS``, n_dup_lines the lines with a word that
    equal an earlier line of the text, and n_repeat_words the words within runs of ``WINDOW`` words that the text
    holds twice or more. Runs are compared by 64-bit hashes.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kind = np.zeros(256, np.uint8)
    kind[list(BLANKS)], kind[list(SYMBOLS)] = 1, 2
    for k, letters in ((3, range(65, 91)), (4, range(97, 123)), (5, range(48, 58))):
        kind[list(letters)] = k
    kind[0x80:0xC0], kind[0xC0:] = 6, 7  # within and at the start of a longer character
    kinds = kind[raw]
    blank, symbol, upper, lower, digit, inner, other = (sums(kinds == k, ends) for k in range(1, 8))
    words = split_words(texts)
    n_words, doc = np.diff(words.bounds), row_of(words.bounds)
    lines = pc.split_pattern(texts, "\n")
    coded = lines.flatten().dictionary_encode()
    starts = lines.offsets.to_numpy().astype(np.int64)
    full = (pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary)).to_numpy(zero_copy_only=False) > 0)[coded.indices]
    of = row_of(starts - starts[0])[full]
    distinct = np.unique((of << 32) | coded.indices.to_numpy()[full]) >> 32
    n_lines = np.bincount(of, minlength=len(texts))
    out = {"n_words": n_words, "word_chars": np.diff(ends) - inner - blank, "n_symbols": symbol,
           "n_dup_lines": n_lines - np.bincount(distinct, minlength=len(texts)),
           "n_repeat_words": _repeated(words.codes, words.bounds, doc)}
    pairs = np.unique((doc << 32) | words.codes) >> 32
    some, chars = np.maximum(n_words, 1), np.maximum(out["word_chars"], 1)
    return out | {
        "log_words": np.log1p(n_words), "word_length": chars / some, "symbols_per_word": symbol / some,
        "dup_lines_per_line": out["n_dup_lines"] / np.maximum(n_lines, 1), "repeated_words": out["n_repeat_words"] / some,
        "distinct_words": np.bincount(pairs, minlength=len(texts)) / some, "words_per_line": n_words / np.maximum(n_lines, 1),
        "letters": (upper + lower + other) / chars, "upper_case": upper / chars, "digits": digit / chars, "line_ends": n_lines / chars}


def _repeated(codes: np.ndarray, bounds: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Words of each text within runs that it holds more than once."""
    none = np.zeros(len(bounds) - 1, np.int64)
    if len(codes) < WINDOW:
        return none
    values, n = mix(codes.astype(np.uint64) + np.uint64(1)), len(codes) - WINDOW + 1
    runs = mix(doc[:n].astype(np.uint64))
    for k in range(WINDOW):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + values[k:n + k]
    at = np.flatnonzero(doc[:n] == doc[WINDOW - 1:])
    runs = runs[at]
    ordered = np.sort(runs)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return none
    at = at[twice[np.searchsorted(twice, runs).clip(0, len(twice) - 1)] == runs]
    edge = np.zeros(len(codes) + 1, np.int64)
    edge[at] += 1
    edge[at + WINDOW] -= 1
    return sums(np.cumsum(edge[:-1]) > 0, bounds)


class Trees(NamedTuple):
    """Full trees of one depth as node arrays: node k leads to 2k + 1, or to 2k + 2 where the feature exceeds the limit."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of features."""
        total, inner, at = np.full(len(rows), self.base), self.feature.shape[1], np.arange(len(rows))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def boost(rows: np.ndarray, labels: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 4, rate: float = 0.15,
          bins: int = 64, least: float = 5.0) -> Trees:
    """Fits trees to labels 0 and 1 by second-order steps over binned features.

    A split on a monotone feature must order its sides, and the values below each side stay on their side of the
    middle between both, so the whole score is monotone. ``least`` is the smallest sum of curvature in a leaf.
    """
    inner = 2 ** depth - 1
    limits = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(1) for x in rows.T]
    binned = np.stack([np.searchsorted(e, x, side="left") for e, x in zip(limits, rows.T)], 1)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    total, out = np.full(len(rows), base), []
    for _ in range(trees if 0 < labels.sum() < len(labels) else 0):
        p = 1 / (1 + np.exp(-total))
        slope, curve, node = labels - p, p * (1 - p), np.zeros(len(rows), np.int64)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.zeros(width)
            here = node - first
            sides = {}
            for f, way in enumerate(monotone):
                key, size = here * bins + binned[:, f], width * bins
                g, h = (np.cumsum(np.bincount(key, weights=w, minlength=size).reshape(width, bins), 1) for w in (slope, curve))
                gl, hl, gr, hr = g[:, :-1], h[:, :-1], g[:, -1:] - g[:, :-1], h[:, -1:] - h[:, :-1]
                a, b = (x.clip(low[first:first + width, None], high[first:first + width, None]) for x in (gl / (hl + 1), gr / (hr + 1)))
                gain = gl * a - (hl + 1) * a ** 2 / 2 + gr * b - (hr + 1) * b ** 2 / 2 - g[:, -1:] ** 2 / (h[:, -1:] + 1) / 2
                gain[(hl < least) | (hr < least) | (way * (b - a) < 0)] = 0
                gain[:, len(limits[f]):] = 0
                cut = np.argmax(gain, 1)
                for k in np.flatnonzero(gain[np.arange(width), cut] > best + 1e-9):
                    best[k] = gain[k, cut[k]]
                    feature[first + k], limit[first + k] = f, limits[f][cut[k]]
                    sides[k] = (way, (a[k, cut[k]] + b[k, cut[k]]) / 2)
            for k in range(width):
                n, (way, middle) = first + k, sides.get(k, (0, 0))
                low[2 * n + 1:2 * n + 3], high[2 * n + 1:2 * n + 3] = low[n], high[n]
                if way:
                    upper, lower = (2 * n + 2, 2 * n + 1) if way > 0 else (2 * n + 1, 2 * n + 2)
                    low[upper], high[lower] = middle, middle
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
        g, h = (np.bincount(node - inner, weights=w, minlength=inner + 1) for w in (slope, curve))
        leaf = rate * (g / (h + 1)).clip(low[inner:], high[inner:])
        total += leaf[node - inner]
        out.append((feature, limit, leaf))
    parts = [np.array([t[k] for t in out]).reshape(len(out), inner + (k == 2)) for k in range(3)]
    return Trees(base, parts[0].astype(np.int64), *parts[1:])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000) -> Trees:
    """Learns from at most ``rows`` labelled documents, whose statistics the driver gathers."""
    def run(step):
        counts = text_counts(step.column("text"))
        return pa.RecordBatch.from_arrays([step.column("doc_id").cast(pa.int64()), step.column(label).cast(pa.float64()),
                                           *(pa.array(counts[f].astype(float)) for f in FEATURES)], ["doc_id", label, *FEATURES])

    found = map_steps(labelled_sample(docs, labels, label, rows), "text", run,
                      f"doc_id long, {label} double, " + ", ".join(f"{f} double" for f in FEATURES))
    table = found.toPandas().sort_values("doc_id")
    return boost(table[list(FEATURES)].to_numpy(), table[label].to_numpy(), list(FEATURES.values()))


def judge(docs: DataFrame, trees: Trees, threshold: float = 0.5, min_words: int = 20, repeated: float = 0.3) -> DataFrame:
    """doc_id, ``COUNTS``, base_failed, score and kept for every row of ``docs`` (doc_id, text; other columns are ignored).

    Texts of fewer than ``min_words`` words, null and empty ones among them, and texts with more than the share
    ``repeated`` of words in repeated runs fail at once; of the others those are kept that score ``threshold`` or more.
    """
    def run(step):
        counts = text_counts(step.column("text"))
        failed = (counts["n_words"] < min_words) | (100 * counts["n_repeat_words"] > round(100 * repeated) * counts["n_words"])
        found = trees.score(np.stack([counts[f] for f in FEATURES], 1).astype(float))
        return pa.RecordBatch.from_arrays(
            [step.column("doc_id"), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS), pa.array(failed), pa.array(found),
             pa.array(~failed & (found >= threshold))], ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    rows = docs.select("doc_id", "text")
    return map_steps(rows, "text", run, f"doc_id {dict(rows.dtypes)['doc_id']}, " + ", ".join(f"{c} long" for c in COUNTS)
                     + ", base_failed boolean, score double, kept boolean")

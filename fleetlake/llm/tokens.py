"""Token ids of whole texts with a word-level BPE vocabulary of the tokenizers library.

The vocabulary never joins characters across white space, so each distinct word is
encoded once per Python worker and its ids are reused wherever the word occurs.
"""

from __future__ import annotations

import os
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from fleetlake.llm.words import split_words

# Distinct words whose ids a worker keeps; beyond it the memory starts anew.
KEPT_WORDS = 1_500_000
# Marks that may follow a word; after a letter they are pieces of their own.
MARKS = ".,;:!?|"
# Byte-level vocabularies write a byte as the character of its value, and those without a visible one from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: 0x100 + n for n, b in enumerate(b for b in range(0x100) if b not in _VISIBLE)}


class WordEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``, many at a time.

    Only for vocabularies in lower case that split at white space and between letters and marks.
    """

    def __init__(self, path: str):
        # The vocabulary file is at this path on every machine, or was sent to them with addFile.
        found = path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))
        self.tokenizer = Tokenizer.from_file(found)
        self.size = self.tokenizer.get_vocab_size()
        self.forget()

    def forget(self) -> None:
        """Known words are kept by a 64-bit hash, in ascending order, with the place of their ids."""
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.lengths, self.pool, self.used = np.zeros(1 << 16, np.int32), np.zeros(1 << 18, np.uint32), 0
        self.firsts = np.zeros(1 << 16, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Plain words, each one piece to the vocabulary, go straight to its merges, in their byte alphabet."""
        merges = self.tokenizer.model.tokenize
        ids = [[t.id for t in merges(w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_LETTERS))]
               if w.isalpha() and (w.isascii() or w == w.lower() and is_normalized("NFC", w)) else None for w in words]
        rest = [k for k, x in enumerate(ids) if x is None]
        for k, e in zip(rest, self.tokenizer.encode_batch_fast([words[k] for k in rest], add_special_tokens=False)):
            ids[k] = e.ids
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
        first, n = len(self.hashes), len(self.hashes) + len(words)
        if n > len(self.lengths):
            self.lengths, self.firsts = (np.concatenate([x, np.zeros(n, x.dtype)]) for x in (self.lengths, self.firsts))
        if self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(len(self.pool) // 2 + len(flat), np.uint32)])
        self.lengths[first:n], self.firsts[first:n] = lengths, self.used + np.cumsum(lengths) - lengths
        self.pool[self.used:self.used + len(flat)] = flat
        self.used += len(flat)

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self.hashes) > KEPT_WORDS:
            self.forget()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        if len(new := np.flatnonzero(~known)):
            self._learn([words[k] for k in new])
            order = np.argsort(hashes[new])
            self.places = np.insert(self.places, at[new][order], len(self.hashes) + order)
            self.hashes = np.insert(self.hashes, at[new][order], hashes[new][order])
            at = np.searchsorted(self.hashes, hashes)
        return self.places[at]

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, firsts, lengths) for distinct words; letters and the marks after them are looked up apart."""
        stems = pc.utf8_rtrim(words, MARKS)
        # Some letters turn into a letter and a mark when they are normalised or put in lower case; such words stay whole.
        whole = pc.or_(pc.match_substring(stems, "\u0130"), pc.not_equal(pc.utf8_normalize(stems, "NFC"), stems))
        apart = pc.and_not(pc.utf8_is_alpha(stems), whole)
        tails = pc.if_else(apart, pc.replace_substring_regex(words, r"^\pL+", ""), "")
        stems = pc.if_else(apart, pc.if_else(pc.string_is_ascii(stems), pc.ascii_lower(stems), stems), words)
        coded = pa.concat_arrays([stems, tails]).dictionary_encode()
        places = self._places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        places = places.reshape(2, -1).T.ravel()
        lengths = self.lengths[places]
        ids = self.pool[_spans(self.firsts[places], lengths)]
        lengths = lengths[::2] + lengths[1::2]
        return ids, np.cumsum(lengths) - lengths, lengths

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How often each id occurs in all the texts together."""
        words = split_words(texts)
        ids, _, lengths = self._word_ids(words.distinct)
        times = np.bincount(words.codes, minlength=len(lengths))
        return np.bincount(ids, weights=np.repeat(times, lengths), minlength=self.size).astype(np.int64)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of text i are ``ids[bounds[i]:bounds[i + 1]]``, ``end_id`` last when given."""
        words = split_words(texts)
        pool, firsts, lengths = self._word_ids(words.distinct)
        lengths = lengths[words.codes]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[words.bounds]
        ids = pool[_spans(firsts[words.codes], lengths)]
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def _spans(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places firsts[0], firsts[0] + 1, ... of all spans, one after another."""
    at = np.repeat(firsts - np.cumsum(lengths) + lengths, lengths)
    at += np.arange(len(at))
    return at


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's own encoder for a vocabulary file, kept between tasks."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = WordEncoder(path)
    return _encoders[path]

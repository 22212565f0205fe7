from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetlake.llm import huffman, packing
from fleetlake.llm.tokens import WordEncoder


def expected_ids(vocabulary, text, end):
    return Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids + [end]


def test_ids_equal_the_tokenizers_own(vocabulary):
    texts = [None, "", "  ", "Hello, WORLD!! it's (fine).", "a\x0bb\x1cc\x85d", "<|endoftext|>x <|EndOfText|>", "J̌ é É naïve, 12.5% ʼn ǅ", "a,. b|| c"]
    ids, bounds = WordEncoder(vocabulary).encode(pa.array(texts), 7)
    for k, text in enumerate(texts):
        assert ids[bounds[k]:bounds[k + 1]].tolist() == expected_ids(vocabulary, text, 7)
    counted = WordEncoder(vocabulary).counts(pa.array(texts))
    assert counted.sum() == len(ids) - len(texts)


def test_packing_places_every_id_once(spark, vocabulary, odd_docs):
    rows = packing.pack(odd_docs, vocabulary, length=64, quantum=16).collect()
    places = sorted((r["sequence_id"] * 64 + r["offset"], r["length"]) for r in rows)
    assert [p for p, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
    assert all(r["offset"] + r["length"] <= 64 for r in rows)
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["start"]):
        found[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for d in odd_docs.collect():
        copies = 2 if d["doc_id"] == 4 else 1
        assert sum(len(i) for _, i in found[d["doc_id"]]) == copies * len(expected_ids(vocabulary, d["text"], 1))
    assert [i for _, part in found[5] for i in part] == expected_ids(vocabulary, "word " * 30_000, 1)


def test_packing_keeps_target_proportions(spark, vocabulary):
    docs = spark.createDataFrame([(k, "word " * 99, "ab"[k % 2]) for k in range(200)], "doc_id long, text string, source string")
    rows = packing.pack(docs, vocabulary, length=64, quantum=16, weights={"a": 3, "b": 1}).collect()
    first = [r for r in rows if r["sequence_id"] < 100]
    assert abs(sum(r["length"] for r in first if r["source"] == "a") / 6400 - 0.75) < 0.01
    assert packing.pack(docs.limit(0), vocabulary).count() == 0


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21])
    assert huffman.code_lengths(counts, 18).tolist() == [0, 7, 7, 6, 5, 4, 3, 2, 1]
    short = huffman.code_lengths(counts, 4)
    assert short.max() == 4 and sum(2.0 ** -int(n) for n in short if n) == 1
    assert huffman.code_lengths(np.array([0, 9])).tolist() == [0, 1]


def test_token_files_round_trip(spark, vocabulary, odd_docs, workdir):
    huffman.write_token_files(odd_docs, f"{workdir}/files", vocabulary, block_ids=1000)
    rows = huffman.read_token_files(spark, f"{workdir}/files").orderBy("start").collect()
    start = 0
    for r, d in zip(rows, sorted(odd_docs.collect(), key=lambda d: d["doc_id"] or 0), strict=True):
        ids = expected_ids(vocabulary, d["text"], 2)
        assert (r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (d["doc_id"], start, ids)
        start += len(ids)
    huffman.write_token_files(odd_docs.limit(0), f"{workdir}/none", vocabulary)
    assert huffman.read_token_files(spark, f"{workdir}/none").count() == 0


def test_token_files_encode_each_text_once(spark, vocabulary, workdir, monkeypatch):
    seen, own = spark.sparkContext.accumulator(0), huffman.encoder

    class Counting:
        def __init__(self, path):
            self.path = path

        def __getattr__(self, name):
            def call(texts, *rest):
                seen.add(len(texts))
                return getattr(own(self.path), name)(texts, *rest)
            return call

    monkeypatch.setattr(huffman, "encoder", Counting)
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(50)], "doc_id long, text string")
    huffman.write_token_files(docs, f"{workdir}/files", vocabulary)
    assert seen.value == 50
    assert huffman.read_token_files(spark, f"{workdir}/files").count() == 50


def test_ids_of_all_letters_before_marks(vocabulary):
    """Letters that normalisation or lower case takes apart must not be split from what follows."""
    words = WordEncoder(vocabulary)
    letters = [chr(c) for c in range(0x3000) if chr(c).isalpha()] + [chr(c) for c in range(0xF900, 0xFFFF) if chr(c).isalpha()]
    texts = [f"{x},{a}b{x}{x} {x}." for x, a in zip(letters, letters[1:])]
    ids, bounds = words.encode(pa.array(texts))
    plain = words.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert all(ids[bounds[k]:bounds[k + 1]].tolist() == e.ids for k, e in enumerate(plain))

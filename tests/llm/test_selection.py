"""Mixing, near duplicates, boilerplate lines, toxicity and quality on small made-up rows."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import lines, mixing, near, quality, toxicity
from fleetlake.llm.storage import stored


def test_targets_are_shared_again_above_the_limit():
    assert mixing.share_out([10, 100, 100], [3, 1, 2], 150) == [20, 130 / 3, 260 / 3]
    assert mixing.share_out([10, 10], [1, 3], 30, least=1) == [12.5, 17.5]
    assert mixing.share_out([0], [1], 0) == [0]


def test_flow_reroutes_shared_documents():
    # The shared pattern must serve the second source, although the first asks before it.
    assert mixing.route([10, 10], [[0, 1], [0]], [10, 10], 1) == [{0: 0, 1: 10}, {0: 10}]


def test_mix_meets_targets_and_repeats(spark):
    random.seed(1)
    docs = spark.createDataFrame([(k, random.randint(0, 50), ["a"] if k % 3 else ["a", "b"]) for k in range(3000)],
                                 "doc_id long, size long, members array<string>").cache()
    total = docs.agg(F.sum("size")).first()[0]
    out = mixing.mix(docs, {"a": total * 0.5, "b": total * 0.4})
    rows = sorted(map(tuple, out.collect()))
    assert rows == sorted(map(tuple, mixing.mix(docs, {"a": total * 0.5, "b": total * 0.4}).collect()))
    assert abs(sum(r[1] * r[3] for r in rows) - total * 0.9) < 10 and max(r[3] for r in rows) <= 2
    assert mixing.mix(docs.limit(0), {}).count() == 0


def jaccard(a, b):
    a, b = (Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) for w in (a.split(), b.split()))
    return sum((a & b).values()) / sum((a | b).values())


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    random.seed(2)
    texts = [" ".join(random.choice("abcdefghijklmnopqrstuvwxyz") * 3 + str(random.randint(0, 99)) for _ in range(120)) for _ in range(12)]
    for t in texts[:6]:
        for edits in (0, 1, 2, 3, 4):
            words = t.split()
            for k in random.sample(range(120), edits):
                words[k] = "new"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parent = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if jaccard(texts[a], texts[b]) >= 0.8 and parent[a] != parent[b]:
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    assert dict(near.near_duplicates(docs).collect()) == dict(enumerate(parent))
    odd = near.near_duplicates(odd_docs).collect()
    assert len(odd) == 8 and all(r["doc_id"] == r["class_id"] for r in odd)
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_links_are_followed_only_until_they_lead_to_classes(spark, monkeypatch):
    written = []
    monkeypatch.setattr(near, "stored", lambda df, name: written.append(name) or stored(df, name))
    classes = lambda links: dict(near.link_classes(spark.createDataFrame(links, "a long, b long")).collect())
    assert classes([(3, 1), (1, 2), (5, 4), (5, 4), (6, 6)]) == {2: 1, 3: 1, 5: 4} and len(written) == 1
    assert classes([]) == {} and len(written) == 2
    chain = [(k, k + 1) for k in range(9)] + [(20, 19), (20, 11), (19, 30), (12, 30)]
    assert classes(chain) == {k: 0 for k in range(1, 10)} | {k: 11 for k in (12, 19, 20, 30)}


def test_near_copies_are_found_among_texts_with_a_long_shared_passage(spark):
    random.seed(5)
    words = lambda n: [str(random.random()) for _ in range(n)]
    passage, texts = words(340), []
    for k in range(300):
        own = words(56)
        texts.append(" ".join(passage + own))
        if k < 40:
            texts.append(" ".join(passage + own[:22] + words(34)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert jaccard(texts[0], texts[1]) >= 0.8 > jaccard(texts[0], texts[2])
    # Bands of one row hold most texts each.
    found = dict(near.near_duplicates(docs, rows=1, bands=16).collect())
    assert found == {k: k - (k < 80 and k % 2) for k in range(340)}


def test_rows_loaded_twice_are_kept_once(spark):
    rows = [(1, "one text", "a"), (1, "one text", "b"), (1, "quite another", "a"), (2, "one text", "a"), (3, None, "a"), (3, None, "a"),
            (None, "no id", "a"), (None, "no id", "a"), (4, "alone", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, [rows[k] for k in (0, 2, 4, 6, 7, 8)]))


def test_a_repeated_doc_id_loses_no_text_and_extra_columns_stay(spark):
    """Made-up rows under one doc_id: one text is a copy, the other is not."""
    random.seed(8)
    line = lambda: " ".join(str(random.random()) for _ in range(12))
    notice, copied, own = "All rights reserved.", line(), [line() for _ in range(6)]
    rows = [(1, copied, "a"), (5, copied, "b"), (5, f"{notice}\n{own[0]}", "b"), (5, f"{own[1]}\n{own[2]}", "b"), (6, f"{notice}\n{own[3]}", "a"),
            (7, f"{notice}\n{own[4]}", "c"), (3, f"{notice}\n{own[5]}", "d")]
    docs = spark.createDataFrame([(*r, k, k, k, k, k) for k, r in enumerate(rows)], "doc_id long, text string, source string, _id int, size int, members int, copies int, _row int")
    cleaned = lines.remove_boilerplate(docs)
    texts = {r["_id"]: r["text"] for r in cleaned.collect()}
    assert texts == {k: own[{2: 0, 4: 3, 5: 4}[k]] if k in (2, 4, 5) else r[1] for k, r in enumerate(rows)}
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert {r["text"] for r in kept.collect()} == {r[1] for r in rows}
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) == set(map(tuple, docs.collect()))


def test_common_shingles_count_repeats():
    rng = np.random.default_rng(6)
    texts = [np.sort(rng.integers(0, 40, rng.integers(1, 60))).astype(np.uint32) for _ in range(50)]
    counts = [Counter(t.tolist()) for t in texts]
    assert near.common_shingles(texts).tolist() == [[sum((a & b).values()) for b in counts] for a in counts]


def test_signatures_estimate_weighted_similarity():
    hashes, weights, bounds = np.array([1, 2, 3, 1, 2, 4], np.uint64), np.array([4, 1, 1, 2, 1, 2]), np.array([0, 3, 6])
    a, b = near.bag_minhash(hashes, weights, bounds, 4000)
    assert abs((a == b).mean() - 3 / 8) < 0.04


def test_boilerplate_goes_but_for_its_first_place(spark, odd_docs):
    own = "a long line of its own number "
    rows = [(k, f"s{k % 4}", f"{own}{k}\n  All rights reserved.\n{own}{k + 100}") for k in range(8)]
    rows += [(k, f"s{k}", "a whole copy\nof two lines") for k in range(20, 24)] + [(30, "s1", "twice only"), (31, "s2", "twice only")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = {r["doc_id"]: r for r in lines.remove_boilerplate(docs).collect()}
    assert out[0]["text"] == rows[0][2] and out[5]["text"] == f"{own}5\n{own}105" and out[5]["removed_lines"] == 1
    assert all(out[k]["removed_lines"] == 0 for k in (20, 21, 22, 23, 30, 31))
    kept = lines.remove_boilerplate(odd_docs)
    assert sorted(map(str, kept.drop("removed_lines").collect())) == sorted(map(str, odd_docs.collect()))
    assert lines.remove_boilerplate(docs.limit(0)).count() == 0


def test_unnamed_source_is_a_site_of_its_own(spark):
    rows = [(k, site, f"a text of its own {k}, long enough\nAll rights reserved.") for k, site in enumerate(["a", "", None, "a", None])]
    out = lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r["doc_id"]: r["removed_lines"] for r in out.collect()} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1}


def test_edited_copies_still_resemble_each_other_without_boilerplate(spark):
    random.seed(7)
    line = lambda: " ".join(str(random.random()) for _ in range(24))
    body, footer, rows = [line() for _ in range(20)], "All rights reserved.", []
    for k in range(6):
        edited = [x + " new" if n in (k, k + 6, k + 12) else x for n, x in enumerate(body)]
        rows.append((k, f"s{k}", "\n".join(edited + [footer])))
    rows += [(k, f"s{k}", f"{line()}\n{footer}") for k in range(10, 13)] + [(20, "s1", footer)]
    out = lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r["doc_id"]: r["removed_lines"] for r in out.collect()} == {k: int(k >= 10) for k, _, _ in rows}
    assert {r["class_id"] for r in near.near_duplicates(out.where("doc_id < 10")).collect()} == {0}


def test_toxicity_learns_words_and_pairs(spark, odd_docs):
    random.seed(3)
    plain = [f"w{k}" for k in range(200)]
    rows = []
    for k in range(3000):
        words = random.choices(plain, k=20)
        toxic = k % 5 == 0
        words += ["fool", "group"] if toxic else [random.choice(["fool", "group", "w1"])]
        rows.append((k, " ".join(words), int(toxic)))
    held = rows[2400:]
    docs, labels = (spark.createDataFrame([(r[0], r[n]) for r in rows], s) for n, s in ((1, "doc_id long, text string"), (2, "doc_id long, toxic int")))
    model = toxicity.train(docs, labels.where("doc_id < 2400"))
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert np.mean([(found[k] >= 0.5) == bool(t) for k, _, t in held]) > 0.95
    scored = toxicity.score(odd_docs, model, "part").collect()
    assert len(scored) == 8 and all(0 <= r["part"] <= 1 for r in scored)
    assert toxicity.train(docs, labels.limit(0)).words.size == 0


def test_toxicity_learns_in_little_memory():
    random = np.random.default_rng(3)
    hashes, bounds = random.integers(0, 5000, 1_000_000, dtype=np.int32), np.arange(0, 1_000_001, 500)
    tracemalloc.start()
    toxicity.learn(hashes, bounds, np.arange(2000) % 2.0, epochs=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * hashes.nbytes


def test_quality_counts_and_monotone_trees(spark, odd_docs):
    text = "a b c d e f g h i\nx #\nx #\n a b c d e f g h j | é"
    counts = quality.text_counts(pa.array([None, text, ""]))
    assert [counts[c].tolist() for c in quality.COUNTS] == [[0, n, 0] for n in (24, 24, 3, 1, 16)]
    random = np.random.default_rng(4)
    rows = random.random((4000, 2))
    labels = (rows[:, 0] + 0.3 * np.sin(20 * rows[:, 1]) + random.normal(0, 0.1, 4000) > 0.5).astype(float)
    trees = quality.boost(rows[:3000], labels[:3000], [1, 0])
    assert np.mean((trees.score(rows[3000:]) > 0.5) == labels[3000:]) > 0.9
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4)], 1)
    assert (np.diff(trees.score(line)) >= -1e-12).all()
    assert not any(r["kept"] for r in quality.judge(odd_docs, quality.boost(np.zeros((0, 11)), np.zeros(0), [0] * 11)).collect())

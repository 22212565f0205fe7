"""Hard negatives and whitening against plain numpy over made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import negatives, queries, whitening
from fleetlake.llm.vectors import in_steps

SCHEMA = "vec_id long, label long, embedding array<long>, leaf int"


def brute_negatives(ids, labels, x, anchors):
    out = set()
    for a in anchors:
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [k for k in order if k != a and labels[k] == labels[a]][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            out |= {(ids[a], ids[p], n + 1, ids[k], scores[p], scores[k]) for n, k in enumerate(fits[:10])}
    return out


def test_hard_negatives_equal_brute_force(spark):
    random = np.random.default_rng(1)
    x = np.concatenate([random.integers(-50, 50, (300, 6)), random.integers(-3, 3, (300, 6)) + random.integers(20, 60, (3, 6)).repeat(100, 0)])
    x[320:420] = x[320]  # many equal vectors
    labels, ids = random.integers(0, 3, 600), random.permutation(600)
    labels[5] = 9  # alone with its label
    rows = [(int(i), int(l), v.tolist(), 1) for i, l, v in zip(ids, labels, x)]
    vectors = spark.createDataFrame(rows + rows[:3], SCHEMA)
    found = negatives.mine(vectors, F.col("vec_id") % 4 == 0, ways=4, leaf_rows=16).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_negatives(ids, labels, x, np.flatnonzero(ids % 4 == 0))


def test_hard_negatives_of_odd_rows(spark):
    rows = [(0, 1, [3, 4], 0), (1, 1, [3], 0), (2, 2, [1, 0], 0), (3, None, [3, 4], 0), (None, 1, [3, 4], 0), (4, 2, None, 0), (5, 2, [], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = negatives.mine(vectors, F.col("vec_id") == 0).collect()
    # The second vector ends in a zero: 3 * 3 = 9; a third of it is in the window, nothing is not.
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 9, 3)]
    assert negatives.mine(vectors.limit(0), F.lit(True)).count() == 0


def test_tree_leaves_out_what_cannot_score():
    random = np.random.default_rng(2)
    x = random.integers(0, 9, (4000, 3)) + 200.0 * random.integers(0, 3, (4000, 3))
    tree = negatives.grow(x, np.sqrt((x ** 2).sum(1)).max(), 6, 32)
    leaf, passed = tree.paths(tree.lift(x))
    low, high = ([np.full((len(p), len(p)), v) for p in tree.points] for v in (np.inf, -np.inf))
    for node, k, away in passed:
        low[node][:, k], high[node][:, k] = np.minimum(low[node][:, k], away.min(0)), np.maximum(high[node][:, k], away.max(0))
    tree = tree._replace(low=low, high=high)
    scores = x[:50] @ x.T
    most = np.sort(scores, 1)[:, -200]
    reached = tree.reached(x[:50], most - 100, most)
    for q in range(50):
        inside = (scores[q] >= most[q] - 100) & (scores[q] <= most[q])
        assert reached[q][leaf[inside]].all()
    assert reached.mean() < 0.5


def test_components_equal_those_of_numpy():
    random = np.random.default_rng(3)
    for a in (np.cov(random.standard_normal((300, 40)).T), np.diag([1.0, 1, 1, 5]), np.zeros((3, 3)), np.ones((4, 4)), np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]])):
        values, vectors = whitening.components(a)
        assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-13)
        assert np.allclose(a @ vectors, vectors * values, atol=1e-13) and np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)


def test_whitened_rows(spark):
    random = np.random.default_rng(4)
    distinct = random.integers(-60, 60, (400, 5)) * [9, 7, 5, 3, 1] + [1000, 0, 0, 0, 1 << 21]
    x = np.concatenate([distinct, distinct[:1].repeat(300, 0)])
    vectors = spark.createDataFrame([(k, 0, v.tolist(), 1) for k, v in enumerate(x)] + [(None, 0, x[0].tolist(), 1)], SCHEMA)
    fitted = whitening.fit(vectors)
    found = whitening.whiten(vectors, fitted).collect()
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 4 * 701 and fitted.count == 400 and fitted.error < 1e-9
    for r in found[::7]:
        v = x[r["vec_id"] or 0]
        want = (v - distinct.mean(0)) @ axes[:, -r["component"]] / np.sqrt(values[-r["component"]])
        assert abs(r["whitened"]) == pytest.approx(abs(want), abs=1e-8)
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum()) and r["deviation"] == ((400 * v - distinct.sum(0)) ** 2).sum()


def test_whitening_of_few_and_large_rows(spark):
    for rows, kept in (([], 0), ([[1, 2]], 0), ([[1, 2], [3, 4], []], 2), ([[1 << 40, 0], [0, 1]], 1)):
        vectors = spark.createDataFrame([(k, 0, v, 1) for k, v in enumerate(rows)], SCHEMA)
        fitted = whitening.fit(vectors)
        found = whitening.whiten(vectors, fitted).collect()
        assert len(fitted.values) == kept and len(found) == kept * len(rows)
    # Beyond 64 bits the sum of squares has no value.
    assert all(r["deviation"] is None for r in found)


def test_steps_leave_out_broken_vectors(spark):
    rows = [(0, [0.5, -0.001]), (1, None), (2, [None, 1.0]), (3, [float("nan")]), (4, [float("-inf")]), (5, [])]
    found = in_steps(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [tuple(r) for r in found] == [(0, [128, -1]), (5, [])]


def test_vector_jobs(spark, workdir):
    random = np.random.default_rng(5)
    x = random.normal(0, 0.2, (300, 8)).astype(np.float32)
    labels = random.integers(0, 10, 300)
    vectors = spark.createDataFrame([(k, v.tolist(), int(l)) for k, (v, l) in enumerate(zip(x, labels))], "vec_id long, embedding array<float>, label int")
    vectors.write.parquet(f"{workdir}/embeddings.parquet")
    steps = np.floor(x.astype(float) * 256).astype(int)
    found = queries.hard_negatives(vectors).collect()
    assert set(map(tuple, found)) == brute_negatives(np.arange(300), labels, steps, [0, 100, 200])
    white = queries.whitened_vectors(spark, workdir)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"] and white.count() == 1200

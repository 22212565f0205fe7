"""Hard negatives: the vectors most like an anchor that carry another label, within a window of scores.

The window of each anchor and positive is a range of inner products. With one more component that
gives all data vectors the same length, a range of inner products is a range of distances, an
annulus around the anchor. A tree divides the vectors: every node has several split points, and a
vector goes to the nearest one's subtree. For each split point and each subtree of its node the
tree stores the range of distances between them, over all vectors. A subtree is left out where no
vector with such distances can lie in the annulus. The leaves that remain are searched exactly, in
blocks of a fixed size, whatever their share of the rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored
from fleetlake.llm.vectors import matrix, width_of

# Vectors that the tree's split points are chosen from, split points of a node, and sampled vectors of a leaf.
TREE_ROWS, WAYS, LEAF_ROWS = 4096, 8, 128
# Sizes of a block of queries and of data.
QUERY_BLOCK, DATA_BLOCK = 1024, 4096
LONGEST = 1 << 62


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * x @ points.T, 0))


class Tree(NamedTuple):
    """Split points by node, and for each the number of the child node, or -1 - leaf.

    ``low`` and ``high`` are the ranges of distances [split point, child] of each node, once measured.
    """

    length: float
    points: list[np.ndarray]
    children: list[list[int]]
    leaves: int
    low: list[np.ndarray] | None = None
    high: list[np.ndarray] | None = None

    def lift(self, x: np.ndarray) -> np.ndarray:
        """Data vectors with the component that gives all the same length."""
        return np.column_stack([x, np.sqrt(np.maximum(self.length ** 2 - (x ** 2).sum(1), 0))])

    def paths(self, x: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray]]]:
        """The leaf of each lifted vector, and (node, child, distances to the node's points) of all that pass there."""
        leaf, passed, open_nodes = np.zeros(len(x), np.int32), [], [(0, np.arange(len(x)))] if self.points else []
        while open_nodes:
            node, rows = open_nodes.pop()
            away = distances(x[rows], self.points[node])
            nearest = np.argmin(away, 1)
            for k, child in enumerate(self.children[node]):
                own = nearest == k
                if own.any():
                    passed.append((node, k, away[own]))
                    if child < 0:
                        leaf[rows[own]] = -1 - child
                    else:
                        open_nodes.append((child, rows[own]))
        return leaf, passed

    def reached(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """[anchor, leaf]: whether the leaf may hold vectors whose inner product with the anchor is in [least, most]."""
        out = np.zeros((len(anchors), self.leaves), bool)
        if not self.points:
            out[:] = True
            return out
        square = (anchors ** 2).sum(1) + self.length ** 2
        slack = 1e-6 * (np.sqrt(square) + 1)
        inner, outer = (np.sqrt(np.maximum(square - 2 * s, 0)) for s in (most, least))
        inner, outer = inner - slack, outer + slack
        x = np.column_stack([anchors, np.zeros(len(anchors))])
        open_nodes = [(0, np.arange(len(x)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            away = distances(x[rows], self.points[node])
            for k, child in enumerate(self.children[node]):
                low, high = self.low[node][:, k], self.high[node][:, k]
                # By the triangle inequality, seen from every sibling's split point.
                nearest = np.maximum(away - high, low - away).max(1)
                farthest = (away + high).min(1)
                own = rows[(nearest <= outer[rows]) & (farthest >= inner[rows])]
                if len(own) and child < 0:
                    out[own, -1 - child] = True
                elif len(own):
                    open_nodes.append((child, own))
        return out


def grow(rows: np.ndarray, length: float, ways: int = WAYS, leaf_rows: int = LEAF_ROWS) -> Tree:
    """A tree whose split points are vectors of ``rows`` that lie far from each other."""
    tree = Tree(length, [], [], 1)
    rows, leaves = np.unique(tree.lift(rows), axis=0), 0
    todo = [(rows, None)] if len(rows) > leaf_rows else []
    while todo:
        own, parent = todo.pop()
        if parent:
            tree.children[parent[0]][parent[1]] = len(tree.points)
        chosen = [int(np.argmax(distances(own, own.mean(0)[None])[:, 0]))]
        away = distances(own, own[chosen])[:, 0]
        while len(chosen) < min(ways, len(own)):
            chosen.append(int(np.argmax(away)))
            away = np.minimum(away, distances(own, own[chosen[-1:]])[:, 0])
        node = len(tree.points)
        tree.points.append(own[chosen])
        tree.children.append([0] * len(chosen))
        nearest = np.argmin(distances(own, own[chosen]), 1)
        for k in range(len(chosen)):
            part = own[nearest == k]
            if leaf_rows < len(part) < len(own):
                todo.append((part, (node, k)))
            else:
                tree.children[node][k] = -1 - leaves
                leaves += 1
    return tree._replace(leaves=max(leaves, 1))


def _place(rows: DataFrame, tree: Tree, width: int) -> tuple[DataFrame, Tree]:
    """All rows with their leaf, and the tree with its ranges measured over all of them."""
    def assign(batches):
        for batch in batches:
            leaf = tree.paths(tree.lift(matrix(batch.column("v"), width)))[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    def measure(batches):
        low, high = ([np.full((len(p), len(p)), x) for p in tree.points] for x in (np.inf, -np.inf))
        for batch in batches:
            for node, k, away in tree.paths(tree.lift(matrix(batch.column("v"), width)))[1]:
                low[node][:, k] = np.minimum(low[node][:, k], away.min(0))
                high[node][:, k] = np.maximum(high[node][:, k], away.max(0))
        if low:
            flat = [np.concatenate([x.ravel() for x in side]) for side in (low, high)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat[0]), dtype=np.int32)), *map(pa.array, flat)], ["place", "low", "high"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    placed = stored(rows.mapInArrow(assign, f"{kinds}, leaf int"), "tree-leaves")
    found = placed.select("v").mapInArrow(measure, "place int, low double, high double").groupBy("place").agg(F.min("low"), F.max("high")).collect()
    found = np.array(sorted(map(tuple, found)))
    low, high, at = [], [], 0
    for p in tree.points if len(found) else []:
        for side, column in ((low, 1), (high, 2)):
            side.append(found[at:at + len(p) ** 2, column].reshape(len(p), len(p)))
        at += len(p) ** 2
    return placed, tree._replace(low=low, high=high)


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest allowed scores, ties to smaller ids."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _search(placed: DataFrame, tree: Tree, sample: pa.Table, width: int, queries: DataFrame, same: bool, k: int) -> DataFrame:
    """anchor_id, least, most, vec_id, score, rank: the ``k`` best rows for each of ``queries`` (anchor_id, label, v, least, most).

    They score from ``least`` to ``most`` and carry the anchor's own label (``same``) or another one.
    """
    spark, names = placed.sparkSession, ["anchor_id", "label", "v", "least", "most"]
    some_ids, some_labels, some = sample["vec_id"].to_numpy(), sample["label"].to_numpy(), matrix(sample["v"].combine_chunks(), width)

    def fits(label, own, least, most, ids, labels, scores):
        return ((labels == label) == same) & (ids != own) & (scores >= least) & (scores <= most)

    def leaves(batches):
        for batch in batches:
            x, (own, label, least, most) = matrix(batch.column("v"), width), (batch.column(c).to_numpy() for c in ("anchor_id", "label", "least", "most"))
            bound = least.astype(float)
            for start in range(0, len(x), 256):
                for n, scores in enumerate(x[start:start + 256] @ some.T, start):
                    # The k best of some rows show what the k best of all must reach at least.
                    held = scores[fits(label[n], own[n], least[n], most[n], some_ids, some_labels, scores)]
                    if len(held) >= k:
                        bound[n] = np.partition(held, -k)[-k]
            wanted = tree.reached(x, bound, most.astype(float))
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(wanted.sum(1))]).astype(np.int32), pa.array(np.nonzero(wanted)[1].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), lists], [*names, "leaves"])

    kinds = "anchor_id long, label long, v array<double>, least long, most long"
    asked = stored(queries.select(names).mapInArrow(leaves, f"{kinds}, leaves array<int>"), "anchor-leaves")
    asked = asked.select(*names, F.explode("leaves").alias("leaf"))
    # A leaf's rows and its queries are dealt to blocks by a hash, so no task grows with its leaf.
    blocks = (placed.groupBy("leaf").agg(F.ceil(F.count("*") / DATA_BLOCK).cast("int").alias("parts"))
              .join(asked.groupBy("leaf").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("groups")), "leaf"))
    blocks = F.broadcast(spark.createDataFrame(blocks.collect(), "leaf int, parts int, groups int"))
    some_of = lambda n, *of: F.pmod(F.xxhash64(*of), F.col(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    data = (placed.join(blocks, "leaf")
            .select("leaf", some_of("parts", "vec_id").alias("part"), all_of("groups").alias("group"), F.lit(False).alias("asks"),
                    F.col("vec_id").alias("anchor_id"), "label", "v", F.lit(0).cast("long").alias("least"), F.lit(0).cast("long").alias("most")))
    asking = (asked.join(blocks, "leaf")
              .select("leaf", all_of("parts").alias("part"), some_of("groups", "anchor_id", "least", "most").alias("group"), F.lit(True).alias("asks"), *names))

    def solve(cell: pa.Table) -> pa.Table:
        asks = cell["asks"].to_numpy()
        x, (ids, labels, least, most) = matrix(cell["v"].combine_chunks(), width), (cell[c].to_numpy() for c in ("anchor_id", "label", "least", "most"))
        rows, others, other_labels, out = np.flatnonzero(asks), ids[~asks], labels[~asks], []
        # An anchor with several windows is multiplied once.
        _, first, of = np.unique(ids[rows], return_index=True, return_inverse=True)
        scores = x[rows[first]] @ x[~asks].T
        for q, s in zip(rows, of):
            top = _best(scores[s], others, fits(labels[q], ids[q], least[q], most[q], others, other_labels, scores[s]), k)
            out.append((*(np.full(len(top), c[q]) for c in (ids, least, most)), others[top], scores[s][top].astype(np.int64)))
        parts = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor_id", "least", "most", "vec_id", "score"), parts)))

    found = data.union(asking).groupBy("leaf", "part", "group").applyInArrow(solve, "anchor_id long, least long, most long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "least", "most").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
         ways: int = WAYS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``vectors`` has vec_id and label (integers) and embedding, an array of whole numbers; other columns are ignored.
    An anchor's positives are the rows of its label with the highest inner products. The negatives of each are the best
    rows of other labels that score ``window`` percent of the positive's score; a negative score has none. Ties go to the
    smaller vec_id, and where there are fewer rows than asked for, all are returned. Rows with a null in one of the three
    columns take no part, and of rows that repeat a vec_id only the one with the smallest label and embedding does.
    Scores are exact below 2^53.
    """
    rows = (vectors.where("vec_id is not null and label is not null and embedding is not null")
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("v"), is_anchor.alias("anchor"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "v", "anchor")).alias("row")).select("vec_id", "row.*"))
    rows = stored(rows, "labelled-vectors")
    width = width_of(rows.withColumnRenamed("v", "embedding"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    # A fixed number of rows shapes the tree; its ranges and leaves come from all.
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TREE_ROWS).select("vec_id", "label", "v").toArrow()
    length = rows.agg(F.max(norm)).first()[0] or 0.0
    placed, tree = _place(rows, grow(matrix(sample["v"].combine_chunks(), width), length, ways, leaf_rows), width)
    anchors = placed.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "v")
    everything = anchors.withColumn("least", F.lit(-LONGEST)).withColumn("most", F.lit(LONGEST))
    liked = stored(_search(placed, tree, sample, width, everything, True, positives)
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = window
    liked = liked.select("*", F.ceil(F.col("positive_score") * low / 100).cast("long").alias("least"),
                         F.floor(F.col("positive_score") * high / 100).cast("long").alias("most"))
    limits = liked.select("anchor_id", "least", "most").where("least <= most").distinct()
    found = _search(placed, tree, sample, width, anchors.join(limits, "anchor_id"), False, negatives)
    return (found.withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score").join(liked, ["anchor_id", "least", "most"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

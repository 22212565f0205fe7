"""Exact nearest neighbours by inner product, for a set of queries against all vectors.

A Voronoi join: every vector belongs to its nearest pivot. Summaries of the cells bound what
any of their vectors can score for the queries of another cell, so a vector is sent only to
cells of queries that might need it. Each cell is solved in blocks of a fixed size, whatever
its share of the rows, and the best of the blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored
from fleetlake.llm.vectors import matrix, width_of

# Cells, vectors looked at to choose their pivots, and the sizes of a block of queries and of data.
PIVOTS, PIVOT_ROWS, QUERY_BLOCK, DATA_BLOCK = 64, 4096, 1024, 8192


def choose_pivots(rows: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Centres of at most ``count`` cells of ``rows``, by a few rounds of k-means from spread-out rows."""
    rows = np.unique(rows, axis=0)
    pivots = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)] if len(rows) else rows
    for _ in range(rounds if len(pivots) else 0):
        cell = np.argmin((pivots ** 2).sum(1) - 2 * rows @ pivots.T, 1)
        size = np.bincount(cell, minlength=len(pivots))
        total = np.stack([np.bincount(cell, weights=x, minlength=len(pivots)) for x in rows.T], 1)
        pivots = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], pivots)
    return pivots


def reach(pivots: np.ndarray, data: dict[int, tuple[int, float]], queries: dict[int, tuple[float, float]], k: int) -> np.ndarray:
    """least[j, i]: a vector of cell i may be among the k best for a query of cell j only from this distance to its pivot.

    ``data`` has (rows, radius) of each cell, ``queries`` (radius, longest query). For a query q = p_j + d and a vector
    x = p_i + e, the score is q·p_i + q·e: at least q·p_i - |q| radius, at most q·p_i + |q| |e|.
    """
    inner, norm = pivots @ pivots.T, np.sqrt((pivots ** 2).sum(1))
    least = np.full((len(pivots), len(pivots)), np.inf)
    cells = np.array(sorted(data), dtype=int)
    rows, radius = (np.array([data[i][n] for i in cells], float) for n in (0, 1))
    for j, (own, longest) in queries.items():
        sure = inner[j, cells] - own * norm[cells] - longest * radius
        order = np.argsort(-sure)
        # One more than k, as a query does not count as its own neighbour.
        enough = np.searchsorted(np.cumsum(rows[order]), k + 1)
        bound = sure[order[enough]] if enough < len(order) else -np.inf
        slack = 1e-6 * (1 + np.abs(inner[j, cells]) + longest * (norm[cells] + radius))
        least[j, cells] = (bound - slack - inner[j, cells] - own * norm[cells]) / max(longest, 1e-300) if np.isfinite(bound) else -np.inf
    return least


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` highest inner products of each query row.

    ``vectors`` has vec_id (integers) and embedding, an array of numbers without null or non-finite ones; shorter ones
    count as if they ended in zeros. Rows without a vec_id take no part, and of rows that repeat one only that with the
    least embedding. Scores are exact as long as they are whole numbers below 2^53. Ties go to the smaller vec_id. With
    fewer other rows than ``k`` all are returned; without queries, none.
    """
    spark = vectors.sparkSession
    rows = (vectors.where("vec_id is not null and embedding is not null")
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"), is_query.alias("query"))
            .groupBy("vec_id").agg(F.min(F.struct("v", "query")).alias("row")).select("vec_id", "row.*"))
    rows = stored(rows, "vectors")
    width = width_of(rows.withColumnRenamed("v", "embedding"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_ROWS).select("v").toArrow()["v"].combine_chunks()
    centres = choose_pivots(matrix(sample, width), pivots) if len(sample) else np.zeros((1, width))

    def assign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("v"), width)
            cell = np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, 1)
            away = np.sqrt(((x - centres[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away), pa.array(np.sqrt((x ** 2).sum(1)))],
                                             [*batch.schema.names, "cell", "away", "norm"])

    placed = stored(rows.mapInArrow(assign, "vec_id long, v array<double>, query boolean, cell int, away double, norm double"), "cells")
    own = F.col("query")
    cells = (placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("away").alias("radius"), F.count_if(own).alias("queries"),
                                        F.max(F.when(own, F.col("away"))).alias("own"), F.max(F.when(own, F.col("norm"))).alias("norm")).collect())
    least = reach(centres, {r["cell"]: (r["rows"], r["radius"]) for r in cells},
                  {r["cell"]: (r["own"], r["norm"]) for r in cells if r["queries"]}, k)
    # A cell's queries and the data it needs are dealt to blocks by a hash, so no task grows with its cell.
    asked = {r["cell"]: -(-r["queries"] // QUERY_BLOCK) for r in cells if r["queries"]}
    offered = {j: -(-sum(r["rows"] for r in cells if r["radius"] >= least[j, r["cell"]]) // DATA_BLOCK) for j in asked}
    near = spark.createDataFrame([(int(r["cell"]), [(int(j), float(least[j, r["cell"]]), asked[j], offered[j]) for j in asked
                                                    if r["radius"] >= least[j, r["cell"]]]) for r in cells],
                                 "c int, near array<struct<j:int,least:double,asked:int,offered:int>>")
    plan = spark.createDataFrame([(int(j), asked[j], offered[j]) for j in asked], "c int, asked int, offered int")
    some = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    data = (placed.join(F.broadcast(near), F.col("cell") == F.col("c")).select("vec_id", "v", "away", F.inline("near"))
            .where("away >= least").select("j", F.explode(F.sequence(F.lit(0), F.col("asked") - 1)).alias("q"),
                                           some(F.col("offered")).alias("d"), F.lit(False).alias("query"), "vec_id", "v"))
    asking = (placed.where("query").join(F.broadcast(plan), F.col("cell") == F.col("c"))
              .select(F.col("cell").alias("j"), some(F.col("asked")).alias("q"),
                      F.explode(F.sequence(F.lit(0), F.col("offered") - 1)).alias("d"), F.lit(True).alias("query"), "vec_id", "v"))

    def solve(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        mask = table["query"].to_numpy()
        ids, v = table["vec_id"].to_numpy(), matrix(table["v"].combine_chunks(), width)
        out, others = [], ids[~mask]
        for own, scores in zip(ids[mask], v[mask] @ v[~mask].T):
            scores[others == own] = -np.inf
            # All that reach the k-th best score, in order of vec_id, hold the winners of every tie.
            edge = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            top = np.flatnonzero((scores >= edge) & (scores > -np.inf))
            top = top[np.argsort(-scores[top], kind="stable")[:k]]
            out.append((np.full(len(top), own), others[top], scores[top]))
        parts = [np.concatenate([o[n] for o in out]) if out else np.zeros(0) for n in range(3)]
        return pa.table({"query_id": parts[0].astype(np.int64), "vec_id": parts[1].astype(np.int64), "score": parts[2].astype(float)})

    found = data.union(asking).groupBy("j", "q", "d").applyInArrow(solve, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Mixes overlapping sources to target sizes, repeating documents no more than needed.

Documents with the same set of sources form one pattern. Patterns supply their words,
sources demand their targets, and a minimum-cost flow routes one to the other: a first use
of a document is free and each further use costs more than the one before. Which documents
of a pattern are used once more than the rest follows from a seeded hash of their ids.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored

# Hash buckets of a pattern's documents, and documents among which the last words are chosen one by one.
BUCKETS, CHOICES = 4096, 1000


def word_count(text: str | Column) -> Column:
    """Runs of characters other than the space and U+0009 to U+000D; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = 2.0,
              least: float = 0.0) -> list[float]:
    """Targets by weight that add up to ``total``, each between ``least`` and ``most`` times its size.

    ``least`` times the sizes is granted first and the rest shared by weight; what exceeds ``most`` is shared again.
    """
    out, rest = [least * s for s in sizes], total - least * sum(sizes)
    free = {k for k, s in enumerate(sizes) if s > 0}
    while free and rest > 0:
        unit = rest / sum(weights[k] for k in free)
        full = {k for k in free if out[k] + unit * weights[k] > most * sizes[k]}
        for k in full or free:
            new = most * sizes[k] if full else out[k] + unit * weights[k]
            rest -= new - out[k]
            out[k] = new
        if not full:
            break
        free -= full
    return out


def route(supply: Sequence[int], members: Sequence[Sequence[int]], demand: Sequence[int], uses: int = 2) -> list[dict[int, int]]:
    """Minimum-cost flow from patterns to their sources, ``flow[pattern][source]``.

    Pattern p can give ``uses`` times its supply, each round at a higher cost. A path's cost
    is that of the use it begins with, so cheapest paths first means one use after another.
    """
    flow: list[dict[int, int]] = [dict.fromkeys(m, 0) for m in members]
    open_demand, givers = list(demand), [[p for p, m in enumerate(members) if s in m] for s in range(len(demand))]
    for use in range(1, uses + 1):
        for start in range(len(supply)):
            while room := use * supply[start] - sum(flow[start].values()):
                # Breadth-first over patterns; a source may hand back words of another pattern to be replaced.
                came, queue, end = {("p", start): None}, deque([("p", start)]), None
                while queue and end is None:
                    kind, k = node = queue.popleft()
                    if kind == "s" and open_demand[k] > 0:
                        end = node
                        break
                    near = [("s", s) for s in members[k]] if kind == "p" else [("p", p) for p in givers[k] if flow[p][k] > 0]
                    for x in near:
                        if x not in came:
                            came[x] = node
                            queue.append(x)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                back = [flow[path[i + 1][1]][path[i][1]] for i in range(1, len(path) - 1, 2)]
                amount = min([room, open_demand[end[1]], *back])
                for i in range(len(path) - 1):
                    (kind, a), (_, b) = path[i], path[i + 1]
                    if kind == "p":
                        flow[a][b] += amount
                    else:
                        flow[b][a] -= amount
                open_demand[end[1]] -= amount
    return flow


def fill_room(sizes: np.ndarray, room: int, swaps: int = 8) -> np.ndarray:
    """Which documents to take so that their sizes come close to ``room`` from below, earlier ones first."""
    take = np.zeros(len(sizes), bool)
    for k, n in enumerate(sizes.tolist()):
        if n <= room:
            take[k] = True
            room -= n
    # What is left is filled by exchanging one taken document for a slightly longer one.
    for _ in range(swaps):
        inside, outside = np.flatnonzero(take), np.flatnonzero(~take)
        if not (room and len(inside) and len(outside)):
            break
        outside = outside[np.argsort(sizes[outside], kind="stable")]
        best = np.searchsorted(sizes[outside], sizes[inside] + room, side="right") - 1
        gain = np.where(best >= 0, sizes[outside[best]] - sizes[inside], 0)
        k = int(np.argmax(gain))
        if gain[k] <= 0:
            break
        take[inside[k]], take[outside[best[k]]] = False, True
        room -= int(gain[k])
    return take


def mix(docs: DataFrame, targets: dict[str | None, float], seed: int = 17, uses: int = 2) -> DataFrame:
    """``docs`` with ``copies``: how often the mix takes each document, 0 to ``uses``.

    ``docs`` has doc_id, size (words, long) and members (array of source names, null for no name); a further
    column named copies is replaced. Rows with the same doc_id and members are taken alike. Documents without
    words are never taken, nor is one whose sources have no target. The driver sees one row for each pattern of sources.
    """
    columns = [c for c in docs.columns if c != "copies"]
    # Other columns travel in one, so none of them can clash.
    docs = (docs.select("doc_id", "size", F.array_sort(F.array_distinct("members")).alias("_members"), F.struct(*columns).alias("_row"))
            .withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BUCKETS))))
    counted = docs.where("size > 0").groupBy("_members", "_bucket").agg(F.sum("size").alias("n"), F.count("*").alias("docs"))
    counted = stored(counted, "mix-buckets")
    patterns = counted.groupBy("_members").agg(F.sum("n").alias("n")).orderBy("_members").collect()
    names = sorted(targets, key=lambda x: (x is None, x))
    flow = route([r["n"] for r in patterns], [[names.index(m) for m in r["_members"] or [] if m in targets] for r in patterns],
                 [round(targets[m]) for m in names], uses)
    taken = [sum(f.values()) for f in flow]
    spark = docs.sparkSession
    plan = spark.createDataFrame([(r["_members"], t // r["n"], t % r["n"]) for r, t in zip(patterns, taken)],
                                 "_of array<string>, _all long, _rest long")
    same = F.col("_members").eqNullSafe(F.col("_of"))
    # The buckets that fit into the rest go whole, but for the last of them: among their documents and the next
    # ones, those are chosen that fill the rest closely.
    own = Window.partitionBy("_members")
    order = own.orderBy("_bucket")
    fits = F.col("_sum") <= F.col("_rest")
    sized = (counted.join(plan, same).where("_rest > 0").withColumn("_sum", F.sum("n").over(order))
             .withColumn("_ahead", F.sum("docs").over(order) - F.col("docs"))
             .withColumn("_edge", F.sum(F.when(fits, F.col("docs")).otherwise(0)).over(own)))
    near = F.abs(F.col("_ahead") - F.col("_edge")) <= CHOICES // 2
    edges = (sized.where(near).groupBy("_of")
             .agg(F.min("_bucket").alias("_edge"), F.max("_bucket").alias("_last"),
                  F.min(F.col("_sum") - F.col("n")).alias("_sure")).collect())
    edge_of = {tuple(r["_of"] or []): r for r in edges}
    rows = []
    for r, t in zip(patterns, taken):
        e = edge_of.get(tuple(r["_members"] or []))
        rows.append((r["_members"], t // r["n"], e["_edge"] if e else 0, e["_last"] if e else -1, t % r["n"] - e["_sure"] if e else 0))
    plan = spark.createDataFrame(rows, "_of array<string>, _all long, _edge long, _last long, _room long")
    docs = docs.join(F.broadcast(plan), same, "left")

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_bucket", "doc_id"])
        return group[fill_room(group["size"].to_numpy(), int(group["_room"].iloc[0]))][["_number", "doc_id"]]

    numbered = F.hash("_members")
    near = (docs.where("size > 0 and _bucket between _edge and _last")
            .groupBy(numbered.alias("_number"), "_members", "doc_id", "_bucket", "_room").agg(F.sum("size").alias("size")))
    chosen = stored(near.groupBy("_number", "_members").applyInPandas(
        fill, f"_number int, doc_id {dict(docs.dtypes)['doc_id']}"), "mix-last")
    chosen = chosen.select(F.col("_number").alias("_n"), F.col("doc_id").alias("_id"), F.lit(1).alias("_more"))
    docs = docs.join(chosen, (numbered == F.col("_n")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    more = F.when(F.col("_bucket") < F.col("_edge"), 1).otherwise(F.coalesce("_more", F.lit(0)))
    return docs.select("_row.*", F.when(F.col("size") > 0, F.coalesce(F.col("_all") + more, F.lit(0))).otherwise(0).cast("int").alias("copies"))

"""Packs documents into fixed-length training sequences that keep a mixture of sources.

Every source is a queue of token ids. Deficit round-robin serves the queues: a source's
credit grows with its share of each served token, and once the credit covers a slice of
``quantum`` ids, the slice goes out and the rest of the credit is carried on. The served
stream is cut every ``length`` ids, so a sequence holds its sources in the target
proportions up to one slice each, and only the last sequence has room left.

When a slice is served follows from the totals of the sources alone, so every task places
its own documents without seeing the others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored
from fleetlake.llm.tokens import encoder
from fleetlake.llm.words import steps


class RoundRobin:
    """Places in the served stream, for sources with these totals and weights.

    A source that runs out leaves its share to the others by their weights.
    """

    def __init__(self, totals: list[int], weights: list[float], quantum: int):
        self.totals, self.quantum = totals, quantum
        left, share = np.array(totals, float), np.array(weights, float)
        now, served, self.curves = 0.0, np.zeros(len(totals)), [([0.0], [0.0]) for _ in totals]
        while (live := left > 0).any():
            rate = np.where(live, share, 0)
            # Sources of weight 0 come last, by size.
            rate = np.where(live, left, 0) if not rate.any() else rate
            rate /= rate.sum()
            span = np.min(left[rate > 0] / rate[rate > 0])
            now += span
            left -= span * rate
            ended = live & (left < 0.5)
            served = np.where(ended, totals, served + span * rate)
            left[ended] = 0
            for s in np.flatnonzero(live):
                self.curves[s][0].append(now)
                self.curves[s][1].append(served[s])

    def _time(self, source: int, slices: np.ndarray) -> np.ndarray:
        """When the source's credit covers its slices."""
        times, served = self.curves[source]
        return np.interp(np.minimum((slices + 1) * self.quantum, self.totals[source]), served, times)

    def places(self, source: int, slices: np.ndarray) -> np.ndarray:
        """The stream place of the first id of each slice: all that is served before it."""
        at, out = self._time(source, slices), np.zeros(len(slices), np.int64)
        for other, total in enumerate(self.totals):
            if other == source:
                out += slices * self.quantum
                continue
            near = np.interp(at, *self.curves[other]) // self.quantum
            count = np.maximum(near.astype(np.int64) - 1, 0)
            # The estimate may be off by one through rounding; the times themselves decide, ties by source.
            for _ in range(3):
                time = self._time(other, count)
                count += (count * self.quantum < total) & ((time < at) | ((time == at) & (other < source)))
            out += np.minimum(count * self.quantum, total)
        return out


def encode_queues(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of each document, with the ids of its source that its task read before it."""
    def run(batches):
        words, before = encoder(tokenizer), defaultdict(int)
        for step in steps(batches, "text"):
            ids, bounds = words.encode(step.column("text"), end_id)
            lengths, ahead = np.diff(bounds), []
            for source, n in zip(step.column("source").to_pylist(), lengths.tolist()):
                ahead.append(before[source])
                before[source] += n
            data = pa.Array.from_buffers(pa.binary(), len(lengths), [
                None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [step.column("part"), step.column("source"), step.column("doc_id"), pa.array(ahead, pa.int64()),
                 pa.array(lengths, pa.int64()), data], ["part", "source", "doc_id", "ahead", "doc_tokens", "ids"])

    rows = docs.select(F.spark_partition_id().alias("part"), F.col("source").cast("string"), "doc_id", "text")
    return rows.mapInArrow(run, f"part int, source string, doc_id {dict(rows.dtypes)['doc_id']}, ahead long, "
                                "doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, quantum: int = 256,
         weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``docs`` has doc_id, source and text; other columns are ignored. Each document is its
    token ids and ``end_id``; null and empty texts are that one id. Repeated rows are packed as often as they
    occur. ``weights`` are target proportions by source (0 where missing); without them each
    source keeps its own share of all ids, so the mixture holds to the end.

    Returns doc_id, source, start (the document's ids before the piece), length, ids (32-bit
    little-endian), doc_tokens, sequence_id and offset. The driver sees one total per source.
    """
    if length % quantum:
        raise ValueError("the sequence length must be a multiple of the quantum")
    queues = stored(encode_queues(docs, tokenizer, end_id), "queues")
    parts = queues.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n"))
    order = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("first", F.coalesce(F.sum("n").over(order), F.lit(0))), "queue-parts")
    totals = parts.groupBy("source").agg(F.sum("n").alias("n")).orderBy("source").collect()
    numbers = {r["source"]: k for k, r in enumerate(totals)}
    plan = RoundRobin([r["n"] for r in totals],
                      [r["n"] if weights is None else weights.get(r["source"], 0) for r in totals], quantum)

    def run(batches):
        for step in batches:
            if step.num_rows:
                yield _pieces(step, plan, numbers, length)

    # The queue's first place travels with the documents' own rows: parts and sources are few.
    first = parts.select(F.col("source").alias("s"), F.col("part").alias("p"), "first")
    placed = (queues.join(first, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
              .select("doc_id", "source", (F.col("first") + F.col("ahead")).alias("begin"), "doc_tokens", "ids"))
    return placed.mapInArrow(run, f"doc_id {dict(placed.dtypes)['doc_id']}, source string, start long, length long, "
                                  "ids binary, doc_tokens long, sequence_id long, offset long")


def _pieces(step: pa.RecordBatch, plan: RoundRobin, numbers: dict, length: int) -> pa.RecordBatch:
    begin, tokens = (step.column(c).to_numpy() for c in ("begin", "doc_tokens"))
    source = np.array([numbers[s] for s in step.column("source").to_pylist()])
    low, high = begin // plan.quantum, (begin + tokens - 1) // plan.quantum
    row = np.repeat(np.arange(len(begin)), high - low + 1)
    part = low[row] + np.arange(len(row)) - np.searchsorted(row, row)
    start = np.maximum(part * plan.quantum, begin[row])
    end = np.minimum((part + 1) * plan.quantum, (begin + tokens)[row])
    place = np.empty(len(row), np.int64)
    for s in np.unique(source):
        own = np.flatnonzero(source[row] == s)
        slices, back = np.unique(part[own], return_inverse=True)
        place[own] = plan.places(s, slices)[back]
    place += start - part * plan.quantum
    # A slice is no longer than a sequence, so it meets one sequence end at most.
    cut = np.minimum(end - start, length - place % length)
    over = np.flatnonzero(cut < end - start)
    row, place, start = (np.insert(x, over + 1, y) for x, y in (
        (row, row[over]), (place, place[over] + cut[over]), (start, start[over] + cut[over])))
    # Slices served one after another stay one piece within a sequence.
    size = np.append(np.diff(start), 0)
    last = np.append(np.diff(row) != 0, True)
    size[last] = (begin + tokens)[row[last]] - start[last]
    joined = (np.diff(row) == 0) & (place[1:] == place[:-1] + size[:-1]) & (place[1:] % length > 0)
    keep = np.concatenate([[True], ~joined])
    row, place, start = row[keep], place[keep], start[keep] - begin[row[keep]]
    size = np.append(np.diff(start), 0)
    last = np.append(np.diff(row) != 0, True)
    size[last] = tokens[row[last]] - start[last]
    ids = pa.concat_arrays([step.column("ids")])
    bounds = np.concatenate([[0], np.cumsum(size)]) * 4
    offset = ids.offset and int(np.frombuffer(ids.buffers()[1], np.int32)[ids.offset])
    data = pa.Array.from_buffers(pa.binary(), len(row), [
        None, pa.py_buffer((bounds + offset).astype(np.int32)), ids.buffers()[2]])
    of = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [step.column("doc_id").take(of), step.column("source").take(of), pa.array(start), pa.array(size), data,
         pa.array(tokens[row]), pa.array(place // length), pa.array(place % length)],
        ["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

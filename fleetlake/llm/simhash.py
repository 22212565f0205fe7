"""Near duplicates by SimHash fingerprints that differ in few bits.

A fingerprint has a bit for every bit that more than half of a text's shingle hashes have set.
Two that differ in two bits at most agree on two of any four parts of the word, so fingerprints
are dealt to shards by two parts at a time. A shard that holds too many is dealt again by parts
of its remaining bits, until few can differ.

Each shard is a BK-tree: a node's children are keyed by their Hamming distance to it, and a
search follows only the edges whose key is within the radius of its own distance. The trees of
many shards are grown and searched together, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetlake.llm.near import link_classes
from fleetlake.llm.storage import stored
from fleetlake.llm.words import map_steps

SHINGLE, SEED, RADIUS = 3, 42, 2
# Fingerprints of one tree; larger shards are split.
TREE_SIZE = 4096


def fingerprints(texts: list[str | None], width: int = SHINGLE, seed: int = SEED) -> np.ndarray:
    """64-bit SimHash of each text; a text without words has 0."""
    # Lower case here is that of A to Z; words end at the space and at U+0009 to U+000D.
    words = [(t or "").encode().lower().split() for t in texts]
    count = np.array([len(w) for w in words], np.int64)
    line = b" ".join([w for own in words for w in own])
    length = np.fromiter((len(w) for own in words for w in own), np.int64, int(count.sum()))
    ends = np.cumsum(length + 1) - 1
    starts = ends - length
    # A text of fewer words has one shingle of them all.
    shingles = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    bounds = np.cumsum(shingles) - shingles
    first = np.arange(shingles.sum()) + np.repeat(np.cumsum(count) - count - bounds, shingles)
    last = first + np.repeat(np.minimum(count, width) - 1, shingles)
    spans = [line[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist())]
    hashes = np.fromiter(map(xxh64_intdigest, spans, repeat(seed)), np.uint64, len(spans))
    out, full = np.zeros(len(texts), np.uint64), np.flatnonzero(shingles)
    if len(full):
        # Two bits are counted at once, each in its half of the word.
        for bit in range(32):
            on = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(1 << 32 | 1), bounds[full])
            for k, count in ((bit, on & np.uint64(0xFFFFFFFF)), (bit + 32, on >> np.uint64(32))):
                out[full] |= (2 * count.astype(np.int64) > shingles[full]).astype(np.uint64) << np.uint64(k)
    return out


def tree_links(shards: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """(a, b): all places a > b of fingerprints in one shard that differ in ``radius`` bits at most.

    ``shards`` names the shard of each fingerprint, equal ones next to each other.
    """
    n = len(prints)
    roots = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1]])) if n else np.zeros(0, np.int64)
    # Growing: all that wait at a node measure their distance to it; the first of each distance becomes a child.
    node = np.repeat(roots, np.diff(roots, append=n))
    waiting = np.flatnonzero(node != np.arange(n))
    node = node[waiting]
    edges = []
    while len(waiting):
        key = node * 65 + np.bitwise_count(prints[waiting] ^ prints[node])
        order = np.argsort(key, kind="stable")
        waiting, key = waiting[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        child = waiting[new]
        edges.append((key[new], child))
        node = np.repeat(child, np.diff(np.flatnonzero(new), append=len(key)))
        waiting, node = waiting[~new], node[~new]
    keys, children = (np.concatenate(x) for x in zip(*edges)) if edges else (np.zeros(0, np.int64),) * 2
    order = np.argsort(keys)
    keys, children = keys[order], children[order]
    # Searching: every fingerprint starts at its shard's root.
    asking, at = np.arange(n), np.repeat(roots, np.diff(roots, append=n))
    found = []
    while len(asking):
        distance = np.bitwise_count(prints[asking] ^ prints[at]).astype(np.int64)
        near = (distance <= radius) & (at < asking)
        found.append((asking[near], at[near]))
        low = np.searchsorted(keys, at * 65 + np.maximum(distance - radius, 0))
        high = np.searchsorted(keys, at * 65 + np.minimum(distance + radius, 64), "right")
        count = high - low
        asking = np.repeat(asking, count)
        at = children[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def finer(mask: int) -> list[int]:
    """Masks that add two of four parts of the bits that ``mask`` leaves open."""
    bits = [1 << k for k in range(64) if not mask >> k & 1]
    parts = [sum(bits[k * len(bits) // 4:(k + 1) * len(bits) // 4]) for k in range(4)]
    return [mask | a | b for a, b in combinations(parts, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _linked(shards: DataFrame) -> DataFrame:
    """(a, b) of every fingerprint and the first that its tree links it to, from rows with a list of ``prints`` each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prints")
            prints = lists.flatten().to_numpy(zero_copy_only=False)
            a, b = tree_links(np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), prints.view(np.uint64))
            # Links within a shard are passed on as one link to the smallest place they lead to.
            low, before = np.arange(len(prints)), None
            while before is None or (low != before).any():
                before = low.copy()
                np.minimum.at(low, a, before[b])
                np.minimum.at(low, b, before[a])
                low = low[low]
            on = np.flatnonzero(low != np.arange(len(low)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[on]), pa.array(prints[low[on]])], ["a", "b"])
    return shards.mapInArrow(run, "a long, b long")


def close_links(prints: DataFrame, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints in ``prints`` (print) that two bits or fewer set apart."""
    masks, links = [0], None
    rows = prints.select("print", F.lit(0).cast("long").alias("mask"))
    while True:
        table = F.create_map(*[F.lit(x) for m in masks for x in (_signed(m), [_signed(x) for x in finer(m)])])
        rows = (rows.select("print", F.explode(table[F.col("mask")]).alias("mask"))
                .withColumn("part", F.col("print").bitwiseAND(F.col("mask"))).distinct())
        rows = stored(rows, "fingerprint-parts")
        shared = stored(rows.groupBy("mask", "part").agg(F.count("*").alias("n")).where("n > 1"), "fingerprint-shards")
        small = rows.join(shared.where(F.col("n") <= tree_size), ["mask", "part"]).groupBy("mask", "part").agg(F.collect_list("print").alias("prints"))
        links = _linked(small) if links is None else links.union(_linked(small))
        large = shared.where(F.col("n") > tree_size)
        masks = sorted({m & (1 << 64) - 1 for m, in large.select("mask").distinct().collect()})
        if not masks:
            return links
        rows = rows.join(large, ["mask", "part"], "left_semi").select("print", "mask")


def near_duplicates(docs: DataFrame, tree_size: int = TREE_SIZE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links lead to, for every row of ``docs``.

    ``docs`` has doc_id (integers) and text; other columns are ignored. Texts without words, null ones too, have
    fingerprint 0 and link like any other. Repeated rows stay; rows without a doc_id stay and name no component, which is
    null if it holds no other rows. ``tree_size`` must be 256 or more, as so many fingerprints may differ in the last bits.
    """
    def run(step: pa.RecordBatch) -> pa.RecordBatch:
        prints = fingerprints(step.column("text").to_pylist())
        return pa.RecordBatch.from_arrays([step.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    marked = stored(map_steps(docs.select(F.col("doc_id").cast("long"), "text"), "text", run, "doc_id long, print long"), "fingerprints")
    first = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    classes = link_classes(close_links(first.select("print"), tree_size))
    named = first.join(classes, F.col("print") == F.col("id"), "left").select("print", "first", F.coalesce("class_id", "print").alias("class"))
    low = named.groupBy("class").agg(F.min("first").alias("component_id"))
    named = named.join(low, "class").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", fingerprint_text(F.col("print")).alias("fingerprint"), "component_id")


def fingerprint_text(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))

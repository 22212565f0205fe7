"""Token files: documents' token ids in ascending doc_id order, in canonical length-limited Huffman code.

A file set is a folder of Parquet files. ``code`` holds the code length of every id, which
defines the canonical code. ``blocks`` holds one row per block of whole documents:

- part, first: the block's place, as a range of documents and the ids of that range before it
- doc_ids, lengths: its documents and their numbers of ids
- offsets: the bit at which every ``CHECKPOINT``-th id starts, so that decoding can begin there
- bits: the codes, most significant bit first

Each block decodes by itself, and all its checkpoints at once by table lookups.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored
from fleetlake.llm.tokens import encoder
from fleetlake.llm.words import steps

MAX_BITS, CHECKPOINT = 18, 256


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for ids with a count, 0 for the others (package-merge)."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError("more ids than codes of this length")
    used = used[np.argsort(counts[used], kind="stable")]
    weights, lengths = counts[used].astype(np.int64), np.zeros(len(counts), np.uint8)
    if len(used) == 1:
        lengths[used] = 1
    if len(used) < 2:
        return lengths
    merged, kept = weights, []
    for _ in range(limit - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        kept.append(order < len(weights))
        merged = both[order]
    # Of the last list the cheapest 2n - 2 items count; each package among them stands for two items one list before.
    take = 2 * len(weights) - 2
    for single in reversed(kept):
        own = int(single[:take].sum())
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    lengths[used[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        top = int(lengths.max())
        steps = np.left_shift(1, top - lengths[order].astype(np.int64))
        codes[order] = (np.cumsum(steps) - steps) >> (top - lengths[order].astype(np.int64))
    return codes


def encode_ids(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """(bits, offsets of every CHECKPOINT-th id)."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    at = ends - size
    word, shift = at >> 5, (64 - (at & 31) - size).astype(np.uint64)
    value = codes[ids] << shift
    # Codes that begin in the same 32 bits do not overlap, so their sum joins them; the part beyond goes to the next 32.
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    joined = np.add.reduceat(value, starts)
    out = np.zeros(int(ends[-1] + 31 >> 5) + 2, np.uint64)
    out[word[starts]] += joined >> np.uint64(32)
    out[word[starts] + 1] += joined & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes(), at[::CHECKPOINT]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """For every value of the next ``width`` bits: id * 32 + code length."""
    width = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    table = np.repeat(order * 32 + lengths[order], np.left_shift(1, width - lengths[order].astype(np.int64)))
    return np.concatenate([table, np.zeros((1 << width) - len(table), np.int64)]).astype(np.uint32), width


def decode_ids(bits: bytes, offsets: np.ndarray, count: int, table: np.ndarray, width: int) -> np.ndarray:
    """All ids of a block; one step decodes the next id after every checkpoint."""
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at, out = offsets.astype(np.int64), np.empty((CHECKPOINT, len(offsets)), np.uint32)
    last, drop, mask = len(pairs) - 1, 64 - width, np.uint64((1 << width) - 1)
    for k in range(min(CHECKPOINT, count)):
        found = table[(pairs[np.minimum(at >> 5, last)] >> (drop - (at & 31)).astype(np.uint64)) & mask]
        out[k] = found >> 5
        at += found & 31
    return out.T.ravel()[:count]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, block_ids: int = 1 << 20) -> None:
    """Encodes doc_id and text of ``docs`` and writes the file set to ``path``.

    Each document is its token ids and ``end_id``; null and empty texts are that one id. Other columns are ignored;
    rows with the same doc_id are ordered by text. Blocks have about ``block_ids`` ids, or one longer document.
    """
    spark = docs.sparkSession

    def encode(batches):
        first = 0
        for step in steps(batches, "text"):
            ids, bounds = encoder(tokenizer).encode(step.column("text"), end_id)
            cuts = np.unique(np.searchsorted(bounds, np.arange(0, bounds[-1] + block_ids, block_ids)).clip(0, step.num_rows))
            out = []
            for a, b in pairwise(cuts):
                own = ids[bounds[a]:bounds[b]]
                out.append({"part": step.column("part")[0].as_py(), "first": first, "doc_ids": step.column("doc_id")[a:b].to_pylist(),
                            "lengths": np.diff(bounds[a:b + 1]), "ids": own.astype("<u2" if own.max() < 1 << 16 else "<u4").tobytes()})
                first += len(own)
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(step.column("doc_id").type)),
                ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())]))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered = ordered.withColumn("part", F.spark_partition_id())
    place = f"part int, first long, doc_ids array<{dict(ordered.dtypes)['doc_id']}>, lengths array<long>"
    # The code needs the counts of all ids before the first one is written, so plain ids are kept: texts are encoded once.
    blocks = stored(ordered.mapInArrow(encode, f"{place}, ids binary"), "token-ids")

    def count(batches):
        found = np.zeros(0, np.int64)
        for batch in batches:
            for r in range(batch.num_rows):
                own = np.bincount(_block_ids(batch, r))
                if len(own) > len(found):
                    own, found = found, own
                found[:len(own)] += own
        ids = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found[ids])], ["id", "n"])

    counted = blocks.select("lengths", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counted.collect()  # one row for each id of the vocabulary at most
    counts = np.zeros(max([end_id, *(r["id"] for r in rows)]) + 1, np.int64)
    counts[[r["id"] for r in rows]] = [r["n"] for r in rows]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")

    def compress(batches):
        for batch in batches:
            for r in range(batch.num_rows):
                bits, offsets = encode_ids(_block_ids(batch, r), lengths, codes)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[r:r + 1] for c in ("part", "first", "doc_ids", "lengths")),
                     pa.array([offsets], pa.list_(pa.int64())), pa.array([bits], pa.binary())],
                    ["part", "first", "doc_ids", "lengths", "offsets", "bits"])

    blocks.mapInArrow(compress, f"{place}, offsets array<long>, bits binary").write.parquet(f"{path}/blocks")


def _block_ids(batch: pa.RecordBatch, row: int) -> np.ndarray:
    """The plain ids of a block, stored in two or four bytes each."""
    data, count = batch.column("ids")[row].as_buffer(), pc.sum(batch.column("lengths")[row].values).as_py()
    return np.frombuffer(data, f"<u{len(data) // count}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a file set: doc_id, start (ids of all documents before it), n_tokens, ids (32-bit little-endian)."""
    code = spark.read.parquet(f"{path}/code").first()["lengths"]
    table, width = decoding_table(np.frombuffer(code, np.uint8))
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each written range: few, however many documents there are.
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    parts = blocks.groupBy(F.col("part").alias("p")).agg(F.sum(size).alias("n"))
    before = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    starts = {r["p"]: r["start"] for r in parts.select("p", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).collect()}

    def run(batches):
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch.column(c)[r] for c in batch.schema.names}
                lengths = row["lengths"].values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                ids = decode_ids(row["bits"].as_buffer(), row["offsets"].values.to_numpy(), int(bounds[-1]), table, width)
                data = pa.Array.from_buffers(pa.binary(), len(lengths), [
                    None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(starts[row["part"].as_py()] + row["first"].as_py() + bounds[:-1]),
                     pa.array(lengths), data], ["doc_id", "start", "n_tokens", "ids"])

    kind = dict(blocks.dtypes)["doc_ids"][6:-1]
    return blocks.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids binary")

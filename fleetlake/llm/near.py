"""Near-duplicate documents by the weighted Jaccard similarity of their word shingles.

A text is the multiset of its runs of ``SHINGLE`` words, in lower case and without marks
around them. BagMinHash signs it: every shingle owns Poisson processes, one for each of the
weight ranges (0, 1], (1, 2], (2, 4], ..., whose points carry a time, a weight and one of the
signature's components. A component is the earliest point whose weight the text reaches, so
two texts agree in it with a probability equal to their weighted Jaccard similarity.

Signatures are cut into bands. Texts that share a band are candidates; within a band each is
first verified against the member that shares most bands with others, the original of a family
of edited copies. Verified links are joined to classes. Where a band still holds several
classes, texts that share too few shingles with all other classes are done. The rest are compared
with those of other classes, in blocks that fit into a task.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored
from fleetlake.llm.words import map_steps, mix, row_of, split_words

SHINGLE, ROWS, BANDS = 5, 4, 32
FILTER_BITS = 1 << 26
# Texts and shingles, about, of one side of a block of comparisons.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1 << 19
MARKS = string.punctuation + "“”‘’«»„…–—¡¿"


def shingle_hashes(texts: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of the shingles of each text; a text of fewer words has one of all its words."""
    words = split_words(texts)
    plain = pc.utf8_trim(pc.utf8_lower(words.distinct), MARKS).to_pylist()
    # 0 stands for a word of marks only, which does not count.
    of = np.fromiter((xxhash.xxh3_64_intdigest(w) | 1 if w else 0 for w in plain), np.uint64, len(plain))
    values = of[words.codes]
    keep = values != 0
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
    values = values[keep]
    count = np.diff(bounds)
    padded = np.concatenate([values, np.zeros(width, np.uint64)])
    hashes, at = np.zeros(len(values), np.uint64), np.arange(len(values))
    ends = np.repeat(bounds[1:], count)
    for k in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < ends, padded[k:len(values) + k], 0).astype(np.uint64)
    first = at - np.repeat(bounds[:-1], count)
    whole = (first == 0) | (at + width <= ends)
    return mix(hashes[whole]), np.concatenate([[0], np.cumsum(whole)])[bounds]


def multisets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct hashes, how often each occurs, bounds), ascending within each text."""
    doc = row_of(bounds)
    order = np.lexsort((hashes, doc))
    hashes = hashes[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])])[:len(hashes)]
    starts = np.flatnonzero(new)
    return hashes[new], np.diff(starts, append=len(hashes)), np.concatenate([[0], np.cumsum(new)])[bounds]


def bag_minhash(hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Signatures of multisets, one row of ``size`` numbers each; texts without shingles get infinity."""
    n, doc = len(bounds) - 1, row_of(bounds)
    out = np.full(n * size, np.inf)
    top = int(weights.max(initial=1)) - 1
    levels = top.bit_length() + 1
    # One process for each weight range that a shingle's weight reaches into.
    parts = [(np.flatnonzero(weights > low), low, max(low, 1)) for low in [0, *(1 << k for k in range(levels - 1))]]
    item = np.concatenate([p[0] for p in parts])
    low, rate = (np.concatenate([np.full(len(p[0]), p[k]) for p in parts]) for k in (1, 2))
    seed = mix(hashes[item] + low.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    total = np.bincount(doc, weights=weights, minlength=n)
    open_docs, span = total > 0, size * (np.log(size) + 2) / np.maximum(total, 1)
    while open_docs.any():
        live = np.flatnonzero(open_docs[doc[item]])
        state, time = seed[live], np.zeros(len(live))
        while len(live):
            state = state + np.uint64(0x9E3779B97F4A7C15)
            draw = mix(state)
            time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / rate[live]
            on = time <= span[doc[item[live]]]
            live, state, time, draw = live[on], state[on], time[on], mix(draw[on])
            reached = low[live] + (draw >> np.uint64(32)).astype(float) * 2.0 ** -32 * rate[live] < weights[item[live]]
            at = doc[item[live[reached]]] * size + ((draw[reached] & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(out, at, time[reached])
        # A component without a point needs a longer time; points found so far come again.
        open_docs &= np.isinf(out.reshape(n, size)).any(1)
        span = span * 2
    return out.reshape(n, size)


def sign(docs: DataFrame, rows: int = ROWS, bands: int = BANDS) -> DataFrame:
    """doc_id, key (hash of all shingles in order), bands (one hash each) and shingles of each text with words.

    ``shingles`` holds a 32-bit hash for every shingle, repeats included, in ascending order.
    """
    def run(step):
        hashes, bounds = shingle_hashes(step.column("text"))
        full = np.flatnonzero(np.diff(bounds))
        if not len(full):
            return None
        bounds = np.append(bounds[full], len(hashes))
        place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
        key = np.add.reduceat(mix(hashes + mix(place)), bounds[:-1]).astype(np.int64)
        found = bag_minhash(*multisets(hashes, bounds), rows * bands).view(np.uint64).reshape(-1, bands, rows)
        code = np.zeros(found.shape[:2], np.uint64)
        for k in range(rows):
            code = mix(code + found[:, :, k])
        short = (hashes >> np.uint64(32)).astype(np.int64) | (row_of(bounds) << 32)
        short.sort()
        shingles = pa.Array.from_buffers(pa.binary(), len(full), [
            None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer((short & 0xFFFFFFFF).astype("<u4"))])
        lists = pa.ListArray.from_arrays(np.arange(0, code.size + 1, bands, dtype=np.int32), pa.array(code.astype(np.int64).ravel()))
        return pa.RecordBatch.from_arrays([step.column("doc_id").take(pa.array(full)), pa.array(key), lists, shingles],
                                          ["doc_id", "key", "bands", "shingles"])

    return map_steps(docs.select(F.col("doc_id").cast("long"), "text"), "text", run,
                     "doc_id long, key long, bands array<long>, shingles binary")


def _similar(pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b, sa, sb) whose multisets reach the weighted Jaccard similarity."""
    def run(batches):
        for batch in batches:
            keep = []
            for k, (x, y) in enumerate(zip(batch.column("sa"), batch.column("sb"))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                if min(len(x), len(y)) < threshold * max(len(x), len(y)):
                    continue
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                # The n-th repeat of a shingle in one text matches the n-th in the other.
                runs = np.flatnonzero(np.diff(both, prepend=both[0] ^ 1))
                size = np.diff(runs, append=len(both))
                held = np.searchsorted(x, both[runs], "right") - np.searchsorted(x, both[runs], "left")
                common = int(np.minimum(held, size - held).sum())
                if common >= threshold * (len(both) - common):
                    keep.append(k)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))
    return pairs.mapInArrow(run, "a long, b long")


def _repeats(value: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each value came before in its text; a text's values ascend."""
    at = np.arange(len(value))
    new = np.concatenate([[True], (value[1:] != value[:-1]) | (text[1:] != text[:-1])])[:len(value)]
    return at - np.maximum.accumulate(np.where(new, at, 0))


def common_shingles(texts: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the texts share, repeats included; each text's shingles ascend."""
    n, size = len(texts), np.array([len(t) for t in texts])
    value, text = np.concatenate(texts).astype(np.uint64), np.repeat(np.arange(n), size)
    # The n-th repeat of a shingle in one text matches the n-th in the other.
    value = value << np.uint64(32) | _repeats(value, text).astype(np.uint64)
    order = np.argsort(value, kind="stable")
    value, text = value[order], text[order]
    starts = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    held = np.diff(starts, append=len(value))
    out = np.zeros((n, n), np.int64)
    # Shingles of many texts are multiplied as a matrix, those of few are paired one by one.
    many = held > 16
    columns = np.flatnonzero(many)
    for k in range(0, len(columns), 4096):
        part = columns[k:k + 4096]
        count = held[part]
        rows = np.arange(count.sum()) + np.repeat(starts[part] - np.cumsum(count) + count, count)
        matrix = np.zeros((n, len(part)), np.float32)
        matrix[text[rows], np.repeat(np.arange(len(part)), count)] = 1
        out += (matrix @ matrix.T).astype(np.int64)
    few = ~np.repeat(many, held)
    value, text = value[few], text[few]
    for step in range(1, 16):
        same = np.flatnonzero(value[step:] == value[:-step])
        if not len(same):
            break
        pairs = np.bincount(text[same] * n + text[same + step], minlength=n * n).reshape(n, n)
        out += pairs + pairs.T
    np.fill_diagonal(out, size)
    return out


def _mixed(member: DataFrame) -> DataFrame:
    """band, code and least size of the bands in ``member`` that hold several classes."""
    return (member.groupBy("band", "code").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.min("size").alias("least"))
            .where("low != high").select("band", "code", "least"))


def linkable(member: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``member`` (first, size, class_id, band, code) that may resemble a text of another class, with ``common``.

    ``common`` counts a text's shingles that texts of other classes hold too, repeats included. No text of another class
    shares more, so the sizes of two similar texts together are at most (1 + 1 / threshold) * common. Edited copies whose
    own changes set them apart from all others drop out here, however many share a band.
    """
    def numbered(batches):
        for batch in batches:
            size = pc.divide(pc.binary_length(batch.column("shingles")), 4).to_numpy()
            if not size.sum():
                continue
            value = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column("shingles")]).astype(np.int64)
            row = np.repeat(np.arange(len(size)), size)
            of = pa.array(row)
            yield pa.RecordBatch.from_arrays([batch.column("first").take(of), batch.column("class_id").take(of), pa.array(value), pa.array(_repeats(value, row))],
                                             ["first", "class_id", "shingle", "time"])

    bands = _mixed(member)
    rows = stored(member.drop("common").join(bands, ["band", "code"]), "mixed-members")
    named = rows.select("first", "class_id").distinct()
    held = stored(texts.select(F.col("doc_id").alias("first"), "shingles").join(named, "first")
                  .mapInArrow(numbered, "first long, class_id long, shingle long, time long"), "mixed-shingles")
    shared = (held.groupBy("shingle", "time").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
              .where("low != high").select("shingle", "time"))
    common = held.join(shared, ["shingle", "time"]).groupBy("first").agg(F.count("*").alias("common"))
    most = (1 + 1 / threshold) * F.col("common") - F.col("size") + 1e-6
    rows = rows.join(common, "first").where(most >= F.greatest("least", threshold * F.col("size"))).drop("least")
    return stored(rows, "linkable-members")


def _similar_in_blocks(member: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of classes with similar texts that share a band in ``member`` (first, size, class_id, band, code).

    Texts of a band's largest class meet only those of its other classes.
    """
    member = member.join(_mixed(member).drop("least"), ["band", "code"])
    sizes = member.groupBy("band", "code", "class_id").agg(F.count("*").alias("n"), F.sum("size").alias("shingles"),
                                                            F.sum(F.xxhash64("first").cast("decimal(38,0)")).alias("all"))
    groups = (sizes.groupBy("band", "code").agg(F.max(F.struct("n", "shingles", "class_id")).alias("top"), F.sum("n").alias("n"),
                                                F.sum("shingles").alias("shingles"), F.sum("all").alias("all")))
    blocks = lambda n, shingles: F.greatest(F.ceil(n / BLOCK_TEXTS), F.ceil(shingles / BLOCK_SHINGLES))
    # Bands of the same texts need one comparison.
    groups = (groups.groupBy("n", "all").agg(F.min(F.struct("band", "code", "top", "shingles")).alias("one"))
              .select("one.band", "one.code", F.col("one.top.class_id").alias("top"), blocks(F.col("one.top.n"), F.col("one.top.shingles")).alias("inner"),
                      blocks(F.col("n") - F.col("one.top.n"), F.col("one.shingles") - F.col("one.top.shingles")).alias("outer")))
    in_top, number = F.col("class_id") == F.col("top"), F.xxhash64("first")
    own = F.when(in_top, F.pmod(number, "inner")).otherwise(F.col("inner") + F.pmod(number, "outer"))
    others = F.sequence(F.when(in_top, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    cells = (member.join(stored(groups, "mixed-bands"), ["band", "code"])
             .select("band", "code", "first", "class_id", own.alias("own"), F.explode(others).alias("other"))
             .select("band", "code", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "first", "class_id"))

    def run(cell: pa.Table) -> pa.Table:
        texts = [np.frombuffer(x.as_buffer(), np.uint32) for x in cell.column("shingles")]
        of = cell.column("class_id").to_numpy()
        size, common = np.array([len(t) for t in texts]), common_shingles(texts)
        alike = common >= threshold * (size[:, None] + size - common)
        a, b = np.nonzero(alike & (of[:, None] > of))
        return pa.table({"a": of[a], "b": of[b]}).group_by(["a", "b"]).aggregate([])

    return (cells.join(texts.withColumnRenamed("doc_id", "first"), "first").groupBy("band", "code", "i", "j")
            .applyInArrow(run, "a long, b long"))


def _lead_on(links: DataFrame) -> bool:
    """Whether some id in ``links`` (a, b) leads to several others, or to one that leads further."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("met"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1))).groupBy("id").agg(F.sum("out").alias("out"), F.max("met").alias("met"))
    return ends.where("out > 1 or (out = 1 and met = 1)").agg(F.count("*")).first()[0] > 0


def link_classes(links: DataFrame) -> DataFrame:
    """(id, class_id) of every id in ``links`` (a, b) but the classes' own; the class is the smallest id that links lead to.

    Alternates two steps until every id leads straight to its class: neighbours move to their smallest
    common neighbour, first those with larger ids, then the others. Chains of n links take about log n rounds, links
    that lead there from the start take none.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while _lead_on(links):
        low = (links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("low"))
               .select(F.col("a").alias("of"), F.least("a", "low").alias("low")))
        large = links.join(low, F.col("b") == F.col("of")).select("a", F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low.withColumnRenamed("a", "of"), F.col("a") == F.col("of")).where("b > low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = stored(small.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("class_id"))


def listed(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose doc_id may be among ``ids``, found without moving the rows.

    A bitmap of hashed ids goes to every task. Its size is fixed (``FILTER_BITS`` bits), so with very many ids more
    other rows come through, but no listed one is ever lost.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    bits = (ids.toDF("id").select(place("id").alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")))
    at = F.bitmap_bit_position(place("doc_id"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(_at div 8 + 1 as int), 1)")), 16, 10).cast("int")
    return (rows.withColumn("_at", at).join(F.broadcast(bits), F.bitmap_bucket_number(place("doc_id")) == F.col("bucket"))
            .where(F.getbit(byte, F.col("_at") % 8) == 1).select(rows.columns))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, rows: int = ROWS, bands: int = BANDS) -> DataFrame:
    """doc_id and class_id, the smallest doc_id among a document's near copies, for every row of ``docs``.

    ``docs`` has doc_id (integers) and text; other columns are ignored. Rows with the same doc_id share a class.
    Texts without words (null, empty, white space or marks only) are alone in their class; a null doc_id has none. A pair of similarity 0.8 meets in a band with a probability above 1 - 1e-7.
    """
    signed = stored(sign(docs, rows, bands), "signatures")
    # Equal texts are one from here on, however many there are.
    first = signed.groupBy("key").agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"),
                                      F.min(F.length("shingles") / 4).cast("long").alias("size"))
    first = stored(first, "distinct-texts")
    member = first.select("first", "size", F.posexplode("bands").alias("band", "code"))
    shared = stored(member.groupBy("band", "code").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    member = stored(member.join(shared, ["band", "code"]), "band-members")
    weight = member.groupBy("first").agg(F.sum("n").alias("weight"))
    hubs = (member.join(weight, "first").groupBy("band", "code")
            .agg(F.max(F.struct("weight", (-F.col("first")).alias("hub"))).alias("top")))
    pairs = (member.join(hubs, ["band", "code"]).select(F.col("first").alias("a"), (-F.col("top.hub")).alias("b"))
             .where("a != b").distinct())
    pairs = stored(pairs, "candidates")
    texts = stored(listed(signed.select("doc_id", "shingles"), pairs.select("a").union(pairs.select("b"))), "candidate-texts")
    a, b = (texts.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab")
    links = stored(_similar(pairs.join(b, "b").join(a, "a").select("a", "b", "sa", "sb"), threshold), "hub-links")
    classes = link_classes(links)
    member = (member.drop("n").join(classes, F.col("first") == F.col("id"), "left")
              .withColumn("class_id", F.coalesce("class_id", "first")).drop("id"))
    # Once some texts are out, others share less with the rest.
    for _ in range(2):
        member = linkable(member, texts, threshold)
    classes = link_classes(classes.toDF("a", "b").union(_similar_in_blocks(member, texts, threshold)))
    named = (first.select("key", "first").join(classes, F.col("first") == F.col("id"), "left")
             .select("key", F.coalesce("class_id", "first").alias("class_id")))
    found = (signed.select("doc_id", "key").join(named, "key").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.min("class_id").alias("class_id")))
    return (docs.select("doc_id").join(found, F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", F.coalesce("class_id", F.col("doc_id").cast("long")).alias("class_id")))

"""SimHash groups against plain Python, and the trees against all pairs."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from fleetlake.llm import simhash


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """The smallest id that links of two bits lead to, for each id."""
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_brute_force(spark, odd_docs):
    random.seed(1)
    texts = [" ".join(random.choices(["Ab", "c", "É", "dé", "xyz\x0b", "q r", "\n"], k=random.randint(0, 400))) for _ in range(120)]
    for t in texts[:60]:
        words = t.split(" ")
        words[random.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    texts += [None, "", "one", "ONE", "One two"]
    docs = spark.createDataFrame([(k + 7, t) for k, t in enumerate(texts)], "doc_id long, text string")
    prints = {k + 7: brute_print(t) for k, t in enumerate(texts)}
    group = brute_groups(prints)
    for size in (256, 4096):
        found = simhash.near_duplicates(docs, size).collect()
        assert {tuple(r) for r in found} == {(i, f"{prints[i]:016x}", group[i]) for i in prints} and len(found) == len(texts)
    assert len(set(group.values())) < len(texts) - 20
    odd = [tuple(r) for r in simhash.near_duplicates(odd_docs).collect()]
    assert len(odd) == 8 and odd.count((4, f"{brute_print('one two. three'):016x}", 4)) == 2 and (3, "0" * 16, 1) in odd
    assert (None, f"{brute_print('no id here'):016x}", None) in odd
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_trees_find_all_close_pairs():
    rng = np.random.default_rng(2)
    some = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    flip = lambda: np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64)
    prints = np.unique(np.concatenate([some, some ^ flip(), some ^ flip() ^ flip(), some ^ flip() ^ flip() ^ flip()]))
    rng.shuffle(prints)
    shards = np.sort(rng.integers(0, 3, len(prints)))
    a, b = np.nonzero((np.bitwise_count(prints[:, None] ^ prints) <= 2) & (shards[:, None] == shards))
    found = sorted(zip(*map(np.ndarray.tolist, simhash.tree_links(shards, prints))))
    assert found == [(x, y) for x, y in zip(a.tolist(), b.tolist()) if x > y]


def test_crowded_shards_are_split_without_loss(spark):
    """All made-up fingerprints share 48 bits, so the first shards hold them all."""
    values = random.Random(3).sample(range(1 << 16), 3000)
    prints = spark.createDataFrame([(v << 20,) for v in values], "print long")
    group = {v << 20: v << 20 for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    pairs = [1 << k for k in range(20, 36)]
    for v in list(group):
        for a in pairs:
            for b in [0, *pairs]:
                if a != b and v ^ a ^ b in group:
                    low, high = sorted((top(v), top(v ^ a ^ b)))
                    group[high] = low
    found = dict(simhash.link_classes(simhash.close_links(prints, 256)).collect())
    assert {v: found.get(v, v) for v in group} == {v: top(v) for v in group}

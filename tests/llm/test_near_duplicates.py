import inspect
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from vitrina.llm import graph
from vitrina.llm import near_duplicates as nd

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def groups_by_hand(rows, width):
    """Smallest linked ID of every document, by comparing all pairs."""
    sets = [(i, shingles(t, width)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and min(len(a), len(b)) >= 0.8 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in sets}


def copies_made_up_for_the_test():
    """Texts with chains of edited copies around the threshold, equal sets, and odd ones."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \t", "one", "ONE", "one two", "two one", "é", "a a a a", "a a"]
    for _ in range(12):
        base = pick.choices(vocabulary, k=pick.choice([30, 120, 400]))
        for _ in range(25):
            copy = list(base)
            for at in pick.sample(range(len(copy)), int(len(copy) * pick.uniform(0, 0.13))):
                copy[at] = pick.choice(vocabulary)
            texts.append(" ".join(copy))
    return list(enumerate(texts))


def test_groups_equal_all_pairs(documents):
    rows = copies_made_up_for_the_test()
    got = nd.near_duplicate_groups(documents(*rows), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_hand(rows, 2)


def test_blocks_find_the_same_groups(documents, monkeypatch):
    rows = copies_made_up_for_the_test()
    monkeypatch.setattr(nd, "BUCKET_ROWS", 4)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 1500)
    got = nd.near_duplicate_groups(documents(*rows), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_hand(rows, 2)


def test_repeated_ids_and_rows_without_id(documents):
    long = " ".join(f"x{i}" for i in range(50))
    docs = documents((3, long), (3, long), (3, "other text here"), (None, long), (None, "alone again"), (7, long + " more"))
    got = sorted((str(r.doc_id), str(r.component_id)) for r in nd.near_duplicate_groups(docs, width=2).collect())
    assert got == [("3", "3"), ("3", "3"), ("3", "3"), ("7", "3"), ("None", "3"), ("None", "None")]
    assert nd.near_duplicate_groups(docs.limit(0)).count() == 0
    assert nd.without_near_duplicates(docs).where("doc_id = 7").count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(0, 200)]
    star = [(1000, 1001 + i) for i in range(300)]
    edges = spark.createDataFrame([(b, a) for a, b in path] + star, "a long, b long")
    got = graph.components(edges)
    assert got.count() == 201 + 301
    assert {r.component: r.n for r in got.groupBy("component").agg(F.count("*").alias("n")).collect()} == {0: 201, 1000: 301}


def test_sketch_distance_follows_the_similarity():
    rng = np.random.default_rng(1)
    common, own = rng.integers(1, 1 << 62, 1800, dtype=np.uint64), rng.integers(1, 1 << 62, 400, dtype=np.uint64)
    h = np.concatenate([common, own[:200], common, own[200:]])
    sketch = nd.odd_sketches(nd.min_samples(h, np.array([0, 2000, 4000]))).view(np.uint64)
    distance = np.bitwise_count(sketch[0] ^ sketch[1]).sum()
    assert abs(distance - nd.max_sketch_distance(1800 / 2200)) < 35


def test_sketches_rule_out_no_pair_at_the_limit():
    """The exact chance that the sketches of two sets of similarity 0.8 differ too much to be confirmed."""
    margin = inspect.signature(nd.near_duplicate_groups).parameters["margin"].default
    most = int(nd.max_sketch_distance(0.8 - margin))
    bits, samples, lost = np.arange(nd.SKETCH_BITS + 1), nd.SAMPLES, 0.0
    chance = (bits == 0).astype(float)  # of each number of differing bits
    for differing in range(samples + 1):
        lost += math.comb(samples, differing) * 0.2**differing * 0.8 ** (samples - differing) * chance[most + 1 :].sum()
        for _ in range(2):  # a differing sample flips a bit in either sketch
            up, down = chance * (1 - bits / nd.SKETCH_BITS), chance * bits / nd.SKETCH_BITS
            chance = np.append(0, up[:-1]) + np.append(down[1:], 0)
    assert lost < 1e-6

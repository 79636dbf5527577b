"""Near-duplicate documents by MinHash, with odd sketches and exact confirmation.

A document is the set of its word shingles. Documents are linked when the
Jaccard similarity of their sets reaches a threshold, and a group is what such
links connect.

1. Every document gets 240 MinHash samples. Runs of six form 40 band keys; all
   samples are folded into an odd sketch, a 512-bit parity bitmap: two sketches
   differ in few bits when most samples agree.
2. Equal sets become one node. Nodes with a common band key are compared by the
   population count of their XORed sketches, and a bucket emits one tree per
   group of similar nodes, never its pairs. These loose groups take pairs well
   below the threshold, so they only decide what is confirmed together.
3. Within a loose group, links are confirmed on the full sets. A node outside
   the largest group so far is intersected with all others at once through an
   inverted index, so no link between two groups is missed. Large loose groups
   are cut into blocks and every pair of blocks is a task of its own.

Two documents at similarity 0.8 are not compared on their full sets in about 5
of a million cases: they share no band key, or, far more rarely (3 in 100
million), their sketches differ too much. Sets are compared as 64-bit hashes of their shingles.

NULL texts and texts without words have no shingles and link with nothing.
Repeated rows and equal texts fall into one group. Rows without an ID are
grouped with equal sets only, and do not count for the smallest ID.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import textbytes as tb
from vitrina.llm.graph import components, merge, whole_groups
from vitrina.llm.storage import stored
from vitrina.llm.tables import read_table

BANDS, BAND_ROWS, SKETCH_BITS = 40, 6, 512
SAMPLES = BANDS * BAND_ROWS
_MULTIPLIERS = np.random.default_rng(4711).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Nodes of one bucket that one task compares; a larger bucket is dealt into blocks.
BUCKET_ROWS = 4096
#: Shingles of one block of a loose group.
BLOCK_SHINGLES = 2_000_000


def shingle_hashes(texts: tb.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, repeats included, and per text the index of its first one."""
    data = tb.LOWER[texts.data]
    starts, ends, first = tb.spans(texts, tb.WORD[data])
    h = tb.span_hashes(data, starts, ends)
    owner, words = tb.owners(first), np.diff(first)
    size = np.minimum(width, words)[owner]
    place = np.arange(len(h)) - first[:-1][owner]
    begins = np.flatnonzero(place + size <= words[owner])
    out = tb.mix(size[begins].astype(np.uint64))
    for step in range(width):
        more = step < size[begins]
        out[more] = tb.mix(out[more] * np.uint64(3) + h[begins[more] + step])
    return out, np.searchsorted(owner[begins], np.arange(len(texts) + 1))


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a set, whatever its order."""
    return int(tb.mix(tb.mix(shingles + np.uint64(1)).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def min_samples(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash samples (sets x SAMPLES) of sets that all have a shingle."""
    out = np.empty((SAMPLES, len(first) - 1), np.uint64)
    scaled = np.empty_like(h)
    for k in range(SAMPLES):
        np.multiply(h, _MULTIPLIERS[k], out=scaled)
        np.minimum.reduceat(scaled, first[:-1], out=out[k])
    return out.T


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band (sets x BANDS); keys of different bands never meet."""
    rows = samples.reshape(len(samples), BANDS, BAND_ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_ROWS):
        key = tb.mix(key * np.uint64(3) + rows[:, :, k])
    return key.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps (sets x bytes): every sample flips one bit."""
    bit = tb.mix(samples + tb.mix(np.arange(SAMPLES, dtype=np.uint64))) % np.uint64(SKETCH_BITS)
    at = np.arange(len(samples))[:, None] * SKETCH_BITS + bit.astype(np.int64)
    flips = np.bincount(at.ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(bool).reshape(len(samples), SKETCH_BITS), axis=1)


def max_sketch_distance(similarity: float) -> float:
    """Expected differing bits of two sketches at a similarity."""
    return SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, node (hash of the set, NULL for an empty one), band keys and sketch."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tb.slices(batch.column(1)):
                h, first = shingle_hashes(texts, width)
                filled = np.flatnonzero(np.diff(first))
                sizes, nodes = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
                for i in filled:
                    distinct = np.unique(h[first[i] : first[i + 1]])
                    sizes[i], nodes[i] = len(distinct), set_hash(distinct)
                keys = sketches = None
                if len(filled):
                    samples = min_samples(h, np.append(first[filled], len(h)))
                    keys, sketches = band_keys(samples), odd_sketches(samples)
                has = np.zeros(len(texts), bool)
                has[filled] = True
                bounds = np.concatenate([[0], np.cumsum(has * BANDS)]).astype(np.int32)
                packed = np.concatenate([[0], np.cumsum(has * (SKETCH_BITS // 8))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *[batch.column(i).slice(texts.first_row, len(texts)) for i in (0, 2)],
                        pa.array(sizes), pa.array(nodes, mask=~has),
                        pa.ListArray.from_arrays(bounds, pa.array([] if keys is None else keys.ravel(), pa.int64())),
                        pa.Array.from_buffers(
                            pa.binary(), len(texts),
                            [None, pa.py_buffer(packed), pa.py_buffer(b"" if sketches is None else sketches.tobytes())],
                        ),
                    ],
                    names=["doc_id", "text_hash", "n_shingles", "node", "bands", "sketch"],
                )

    schema = f"doc_id {kind}, text_hash long, n_shingles long, node long, bands array<long>, sketch binary"
    return docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(sign, schema)


def similar_in_buckets(members: DataFrame, max_distance: float) -> DataFrame:
    """Links (a, b) that connect the similar nodes of each bucket.

    ``members`` has bucket, block, node and sketch. A group of n similar nodes gives n - 1 links.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, 2):
            node = table.column("node").to_numpy()
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
            end = np.repeat(bounds[1:], np.diff(bounds))
            parent, here = np.arange(len(node)), np.arange(len(node))
            for step in range(1, int(np.diff(bounds).max())):
                here = here[here + step < end[here]]
                apart = here[parent[here] != parent[here + step]]
                close = np.bitwise_count(sketch[apart] ^ sketch[apart + step]).sum(axis=1) <= max_distance
                merge(parent, apart[close], apart[close] + step)
            tied = np.flatnonzero(parent != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[parent[tied]])], names=["a", "b"])

    dealt = members.select("bucket", "block", "node", "sketch").repartition("bucket", "block")
    return dealt.sortWithinPartitions("bucket", "block").mapInArrow(compare, "a long, b long")


def loose_groups(nodes: DataFrame, similarity: float) -> DataFrame:
    """(node, component) for nodes that may have a link; ``nodes`` has node, bands and sketch."""
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least")).where("n > 1")
    blocks = F.ceil(F.col("n") / BUCKET_ROWS)
    members = stored(
        banded.join(shared, "bucket").select(
            "bucket", "node", "least", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block")
        ),
        "buckets",
    )
    links = similar_in_buckets(members.join(nodes.select("node", "sketch"), "node"), max_sketch_distance(similarity))
    across = members.where("blocks > 1").select(F.col("node").alias("a"), F.col("least").alias("b"))
    return components(links.unionByName(across))


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest index that links of ``percent`` similarity connect it to."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    terms, term = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(term, kind="stable")
    posting, first = owner[order], np.searchsorted(term[order], np.arange(len(terms) + 1))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    parent, todo = np.arange(len(sets)), np.ones(len(sets), bool)
    while True:
        largest = np.bincount(parent).argmax()
        open_sets = np.flatnonzero(todo & (parent != largest))
        if not len(open_sets):
            return parent
        one = open_sets[0]
        todo[one] = False
        mine = term[begins[one] : begins[one + 1]]
        lengths = first[mine + 1] - first[mine]
        at = np.repeat(first[mine] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        common = np.bincount(posting[at], minlength=len(sets))
        near = np.flatnonzero(100 * common >= percent * (sizes[one] + sizes - common))
        merge(parent, np.full(len(near), one), near)


def confirmed_links(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes of the same loose group, confirmed on full sets.

    ``groups`` has node, component, n_shingles and the ID of a document with that set.
    """
    blocks = (
        groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    )
    wanted = groups.join(blocks, "component").select("doc_id", "node", "component", "blocks")
    texts = docs.select("doc_id", "text").join(wanted, "doc_id")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = np.asarray(batch.column(3))
            for texts in tb.slices(batch.column(4)):
                h, first = shingle_hashes(texts, width)
                kept, sets = [], []
                for i in range(len(texts)):
                    distinct = np.unique(h[first[i] : first[i + 1]])
                    if len(distinct) and set_hash(distinct) == node[texts.first_row + i]:  # else another text with this ID
                        kept.append(texts.first_row + i)
                        sets.append(distinct.tobytes())
                same = [batch.column(i).take(pa.array(kept, pa.int64())) for i in range(4)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(sets, pa.binary())], names=["component", "blocks", "block", "node", "shingles"])

    columns = ["component", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"), "node", "text"]
    sets = texts.select(*columns).mapInArrow(full_sets, "component long, blocks long, block long, node long, shingles binary")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = sets.withColumn("other", other).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "shingles"
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, 3):
            node, shingles = table.column("node").to_numpy(), table.column("shingles")
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for start, end in zip(bounds, bounds[1:], strict=False):
                if end - start > 1:
                    here = node[start:end]
                    sets = [np.frombuffer(s, np.uint64) for s in shingles.slice(start, end - start).to_pylist()]
                    parent = linked_sets(sets, percent)
                    tied = np.flatnonzero(parent != np.arange(len(here)))
                    a.append(here[tied])
                    b.append(here[parent[tied]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    grouped = dealt.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
    return grouped.mapInArrow(confirm, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, margin: float = 0.2) -> DataFrame:
    """doc_id, text_hash, n_shingles and component_id (the smallest linked ID) of every row of (doc_id, text).

    ``margin`` is how far below the threshold a sketch may estimate a pair that is still confirmed.
    """
    signed = stored(signatures(docs, width), "signatures")
    filled = signed.where("node is not null")
    ids = filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    ids = stored(ids, "nodes")
    named = ids.where("doc_id is not null")
    nodes = filled.join(named.select("doc_id", "node"), ["doc_id", "node"]).dropDuplicates(["node"])
    loose = loose_groups(nodes, percent / 100 - margin)
    links = confirmed_links(docs, loose.join(named, "node"), width, percent)
    linked = components(links)
    placed = ids.join(linked, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = placed.join(least, "component").select("node", "component_id")
    return signed.join(groups, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose ID is the smallest of their group, repeated rows once; rows without an ID stay."""
    groups = near_duplicate_groups(docs, width, percent)
    gone = groups.where("doc_id <> component_id").select("doc_id", "text_hash").distinct().alias("g")
    same = (F.col("d.doc_id") == F.col("g.doc_id")) & (F.xxhash64("d.text") == F.col("g.text_hash"))
    return docs.alias("d").join(gone, same, "left_anti").dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs, and which one of each to keep."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents", "doc_id", "text"), width=2, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))

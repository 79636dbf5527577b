"""Pack tokenised documents into fixed-length sequences with little padding.

A document becomes token IDs and an end mark, cut into pieces of one sequence
length and a shorter rest. Which pieces share a sequence is a cutting-stock
problem over the histogram of piece lengths, so its size doesn't depend on the
corpus: lengths fall into 128 classes, a linear program chooses how often each
pattern of classes is used, and new patterns are found by a knapsack over the
program's prices (column generation). Whole uses of the patterns are handed to
the pieces by their rank within their class; the few left over are packed first
fit, largest first.

Ranks come from counts per hash range, so no class is gathered in one task.
NULL texts count as empty and hold the end mark only. Repeated rows are packed
as often as they occur.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrina.llm.storage import stored
from vitrina.llm.tables import read_table

#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 1
CLASSES = 128
RANGES = 1024


@lru_cache(maxsize=1)
def tokenizer(ranks_path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks file is at ``ranks_path``; loaded once per process."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def patient_tokenizer(path: str) -> Tokenizer:
    """The same vocabulary in a library that takes several times as long, but any text."""
    return Tokenizer.from_file(path)


def token_ids(text: str, folder: str) -> np.ndarray:
    """IDs of ``text`` by the vocabulary files in ``folder``."""
    try:
        return tokenizer(f"{folder}/byte_bpe_50k.tiktoken").encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern engine gives up on a million blanks in a row
        return np.array(patient_tokenizer(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids)


def token_pieces(docs: DataFrame, folder: str, length: int) -> DataFrame:
    """Pieces of at most ``length`` token IDs: doc_id, start, length, ids_crc32, doc_tokens."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, size, check, total = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", folder), END_OF_DOCUMENT).astype("<u4")
                for at in range(0, len(ids), length):
                    piece = ids[at : at + length]
                    row.append(i)
                    start.append(at)
                    size.append(len(piece))
                    check.append(zlib.crc32(piece.tobytes()))
                    total.append(len(ids))
            columns = [batch.column(0).take(pa.array(row, pa.int64()))] + [pa.array(c, pa.int64()) for c in (start, size, check, total)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:]))


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes 1..n (class c weighs c) within ``capacity``."""
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        n = min(room, len(prices))
        worth = value[room - 1 :: -1][:n] + prices[:n]
        choice[room] = worth.argmax() + 1
        value[room] = worth[choice[room] - 1]
        if value[room] <= value[room - 1]:
            value[room], choice[room] = value[room - 1], 0
    pattern, room = np.zeros(len(prices), int), capacity
    while room > 0:
        if choice[room]:
            pattern[choice[room] - 1] += 1
        room -= choice[room] or 1
    return value[capacity], pattern


def pattern_counts(demand: np.ndarray, max_steps: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and their fractional counts that cover ``demand`` with the fewest sequences.

    ``demand[c - 1]`` pieces have class c; ``len(demand)`` classes fill a sequence.
    """
    size = len(demand)
    held = np.flatnonzero(demand)
    basis = np.zeros((len(held), size), int)
    basis[np.arange(len(held)), held] = size // (held + 1)
    counts = demand[held] / basis[np.arange(len(held)), held]
    inverse = np.diag(1.0 / basis[np.arange(len(held)), held])
    for _ in range(max_steps if len(held) else 0):
        prices = np.zeros(size)
        prices[held] = inverse.sum(axis=0)
        value, pattern = best_pattern(np.maximum(prices, 0), size)
        if value <= 1 + 1e-7:
            break
        pattern[prices <= 0] = 0
        change = inverse @ pattern[held]
        ratio = np.where(change > 1e-9, counts / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        counts = np.maximum(counts - ratio[out] * change, 0)
        counts[out] = ratio[out]
        basis[out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return basis, counts


def sequence_plan(demand: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Patterns {class: pieces} with whole counts that hold every piece exactly once."""
    basis, counts = pattern_counts(demand)
    plan, left = [], demand.astype(np.int64).copy()
    for pattern, count in zip(basis, counts, strict=True):
        uses = int(count + 1e-6)
        used = pattern > 0
        if used.any():
            uses = min(uses, int((left[used] // pattern[used]).min()))
            if uses:
                left -= uses * pattern
                plan.append(({int(c) + 1: int(pattern[c]) for c in np.flatnonzero(used)}, uses))
    open_bins: list[list] = []
    for c in range(len(demand), 0, -1):
        for _ in range(int(left[c - 1])):
            fit = next((b for b in open_bins if b[0] >= c), None)
            if fit is None:
                fit = [len(demand), {}]
                open_bins.append(fit)
            fit[0] -= c
            fit[1][c] = fit[1].get(c, 0) + 1
    return plan + [(held, 1) for _, held in open_bins]


def place_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces``."""
    width = length // CLASSES
    spread = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(RANGES))
    ranged = pieces.withColumn("class", F.ceil(F.col("length") / width).cast("int")).withColumn("range", spread)
    counts = ranged.groupBy("class", "range").agg(F.count(F.lit(1)).alias("n"))
    demand = np.zeros(CLASSES, np.int64)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n")).collect():
        demand[row["class"] - 1] = row["n"]
    uses, given, next_sequence = [], dict.fromkeys(range(1, CLASSES + 1), 0), 0
    for pattern, times in sequence_plan(demand):
        for c, each in pattern.items():
            uses.append((c, given[c], given[c] + each * times, each, next_sequence))
            given[c] += each * times
        next_sequence += times
    schema = "class int, from_rank long, to_rank long, each int, first_sequence long"
    plan = pieces.sparkSession.createDataFrame(uses, schema)

    earlier = Window.partitionBy("class").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("class", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("class", "range").orderBy("doc_id", "start", "ids_crc32")
    ranked = ranged.join(before, ["class", "range"]).withColumn("rank", F.col("before") + F.row_number().over(inside) - 1)
    # The plan has a row per class and pattern: bounded by the number of classes, so it fits every task.
    mine = (F.col("p.class") == F.col("r.class")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    placed = ranked.alias("r").join(F.broadcast(plan.alias("p")), mine).select(
        *[F.col(f"r.{c}") for c in pieces.columns], "rank",
        (F.col("first_sequence") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("each"))).alias("sequence_id"),
    )
    ahead = Window.partitionBy("sequence_id").orderBy(F.col("length").desc(), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).drop("rank")


def pack(docs: DataFrame, tokenizer_dir: str | None = None, length: int = 2048) -> DataFrame:
    """Where every piece of every row of (doc_id, text) lies; ``length`` is a multiple of 128.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and ``byte_bpe_50k.json`` on every executor; it defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return place_pieces(stored(token_pieces(docs, folder, length), "pieces"), length)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens from all documents: a row per piece and where it lies."""
    return pack(read_table(spark, data_dir, "documents", "doc_id", "text"))

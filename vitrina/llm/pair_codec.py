"""Encode texts with a word-level byte-pair vocabulary, and decode token IDs.

Byte-pair encoding merges the neighbours of a word in a fixed order. Most words
need none of that work: the longest tokens from left to right are proposed
(speculation), and a check of every two neighbouring tokens tells whether the
merges would have ended there (verification). The check takes the merges of
both tokens back, latest first, and asks at each step whether the two pieces
that then touch would have merged with each other before going their own way.
It runs over all neighbours of many words at once, in numpy. Only words with a
failing pair are merged step by step.

The vocabulary file is a JSON of the ``tokenizers`` library: a BPE whose merges
each make one new token and whose last piece of a word carries an end mark. The
library itself normalises and splits text beyond plain ASCII, so this holds for
any script. Pieces between ASCII blanks are remembered with their tokens; of
those, the ones that have not come up for long are forgotten.

NULL and empty texts have no tokens. A special token's text stands for that
token. Rows are encoded one by one, so repeated rows change nothing, and long
texts are encoded whole.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from vitrina.llm.tables import read_table

PIECE = re.compile(r"[^ \t-\r]+")
#: Printable ASCII without the first character of special tokens: no normalising but lower case, and bytes stand for themselves.
PLAIN = re.compile("[!-;=-~]+")
#: Stands for the end of a word; the byte alphabet of the vocabulary has no such character.
END = "\n"
NEVER = np.iinfo(np.int64).max
#: Pieces and words remembered by a Python worker, characters merged by the plain loop, and characters encoded at once.
REMEMBERED = 300_000
SHORT_WORD = 64
SLICE_CHARS = 1 << 20
SLICE = re.compile(r"(?s).{1,%d}[^ \t-\r]*" % SLICE_CHARS)


class PairCodec:
    """Token IDs of texts, and texts of token IDs, for one vocabulary file."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = model["vocab"]
        size = max([*ids.values(), *self.special.values()]) + 1
        self.tokens = np.full(size, "", object)
        self.tokens[[*ids.values(), *self.special.values()]] = [*ids, *self.special]
        self.first, self.second, self.rank = np.zeros(size, np.int64), np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, made = ids[left], ids[right], ids[left + right]
            self.first[made], self.second[made], self.rank[made] = a, b, rank
            self.merges[a, b] = (rank, made)
        pairs = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], NEVER)
        self.pair_ranks = np.append(np.array([r for r, _ in self.merges.values()], np.int64)[order], NEVER)
        self.by_text = {t.removesuffix(suffix) + END if t.endswith(suffix) else t: i for t, i in ids.items()}
        self.lengths = np.zeros(size, np.int64)
        self.finder = ahocorasick.Automaton()
        for text, i in self.by_text.items():
            self.lengths[i] = len(text)
            self.finder.add_word(text, i)
        self.finder.make_automaton()
        self.ascii_word = regex.compile(next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"
        ))
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.token_array = pa.array(self.tokens, pa.string())
        # IDs as bytes, four each: joining them is cheap, and the garbage collector never visits them.
        self.pieces, self.older_pieces = {}, {}
        self.words, self.older_words = {}, {}

    def proposals(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The longest tokens from left to right in every word, and the word of each.

        Last comes whether each word was covered to its end, as an end mark may be left over.
        """
        text = END.join(words) + END
        found = np.fromiter(chain.from_iterable(self.finder.iter_long(text)), np.int64).reshape(-1, 2)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        word = np.searchsorted(ends, found[:, 0])
        covered = np.bincount(word, self.lengths[found[:, 1]], len(words)) == np.diff(ends, prepend=-1)
        return found[:, 1], word, covered

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of the merge of two tokens in the order of merges; NEVER without one."""
        wanted = left * len(self.first) + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between tokens ``left[i]`` and ``right[i]`` in place."""
        good = np.ones(len(left), bool)
        open_, x, y = np.arange(len(left)), left.copy(), right.copy()
        x_until, y_until = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(open_):
            rank = self.pair_rank(x, y)
            # Of equal merges the one further left goes first: before y's own, after x's own.
            crossed = (rank < x_until) & (rank <= y_until) & (rank < NEVER)
            good[open_[crossed]] = False
            back_x = self.rank[x] >= self.rank[y]
            goes_on = ~crossed & (np.maximum(self.rank[x], self.rank[y]) >= 0)
            x_until, y_until = np.where(back_x, self.rank[x], x_until), np.where(back_x, y_until, self.rank[y])
            x, y = np.where(back_x, self.second[x], x), np.where(back_x, y, self.first[y])
            open_, x, y, x_until, y_until = (a[goes_on] for a in (open_, x, y, x_until, y_until))
        return good

    def merged(self, word: str) -> list[int]:
        """Tokens of a word by merging its characters in order, the leftmost of equal merges first."""
        ids = [self.by_text[c] for c in word[:-1]] + [self.by_text[word[-1] + END]]
        if len(ids) > SHORT_WORD:
            return self._merged_long(ids)
        nothing = (NEVER, 0)
        ahead = [self.merges.get(pair, nothing) for pair in zip(ids, ids[1:])]
        while ahead and (least := min(ahead)) is not nothing:
            i = ahead.index(least)
            ids[i : i + 2] = [least[1]]
            del ahead[i]
            if i:
                ahead[i - 1] = self.merges.get((ids[i - 1], ids[i]), nothing)
            if i < len(ahead):
                ahead[i] = self.merges.get((ids[i], ids[i + 1]), nothing)
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same with a heap, for words where looking through all pairs at each step would take quadratic time."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = []

        def touch(i: int, j: int) -> None:
            if i >= 0 and j < len(ids) and (pair := (ids[i], ids[j])) in self.merges:
                heapq.heappush(waiting, (self.merges[pair][0], i, pair))

        for i in range(len(ids) - 1):
            touch(i, i + 1)
        while waiting:
            _, i, pair = heapq.heappop(waiting)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.merges[pair][1], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            touch(before[i], i)
            touch(i, after[i])
        return [i for i in ids if i >= 0]

    def learn_words(self, words: Iterable[str]) -> None:
        """Remember the tokens of new words: propose, check all neighbours at once, merge where a check fails."""
        new = recalled(words, self.words, self.older_words)
        if not new:
            return
        flat, word, covered = self.proposals(new)
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(flat[inside] * len(self.first) + flat[inside + 1], return_inverse=True)
        covered[word[inside[~self.compatible(*np.divmod(pairs, len(self.first)))[which]]]] = False
        flat, starts = flat.astype(np.int32).tobytes(), (4 * np.searchsorted(word, np.arange(len(new) + 1))).tolist()
        for text, good, start, end in zip(new, covered.tolist(), starts, starts[1:]):
            self.words[text] = flat[start:end] if good else array("i", self.merged(text)).tobytes()

    def learn_pieces(self, pieces: Iterable[str]) -> None:
        """Remember the tokens of new pieces of text that hold no ASCII blank."""
        if max(len(self.pieces), len(self.words)) > REMEMBERED:
            self.older_pieces, self.older_words, self.pieces, self.words = self.pieces, self.words, {}, {}
        new = recalled(pieces, self.pieces, self.older_pieces)
        split = [self.ascii_word.findall(piece.lower()) if PLAIN.fullmatch(piece) else self.split(piece) for piece in new]
        self.learn_words(w for parts in split for w in parts if isinstance(w, str))
        for piece, parts in zip(new, split):
            self.pieces[piece] = b"".join([self.words[w] if isinstance(w, str) else array("i", [w]).tobytes() for w in parts])

    def split(self, piece: str) -> list[str | int]:
        """Words of a piece of text as the library splits them; special tokens are IDs."""
        found: list[str | int] = []
        for part in self.split_special.split(piece) if self.split_special else [piece]:
            if part in self.special:
                found.append(self.special[part])
            else:
                found += [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))]
        return found

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The IDs of every text. Texts are taken in slices that end at a blank, so their words are checked together."""
        waiting: list[tuple[list[str], bool]] = []
        held, begun = 0, []
        for text in texts:
            slices = SLICE.findall(text or "") or [""]
            for i, part in enumerate(slices):
                waiting.append((PIECE.findall(part), i == len(slices) - 1))
                held += len(part)
                if held >= SLICE_CHARS:
                    yield from self._finished(waiting, begun)
                    waiting, held = [], 0
        yield from self._finished(waiting, begun)

    def _finished(self, waiting: list[tuple[list[str], bool]], begun: list[np.ndarray]) -> Iterator[np.ndarray]:
        """IDs of the texts that end in ``waiting``; ``begun`` keeps the first slices of one that doesn't."""
        self.learn_pieces(chain.from_iterable(pieces for pieces, _ in waiting))
        for pieces, ends in waiting:
            begun.append(np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32))
            if ends:
                yield np.concatenate(begun)
                begun.clear()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of IDs: the tokens with a space between them, as the vocabulary names no other way."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.token_array.take(ids.values)), " ")


def recalled(wanted: Iterable[str], known: dict[str, bytes], older: dict[str, bytes]) -> list[str]:
    """The distinct ``wanted`` texts that neither table holds; what only ``older`` holds is put into ``known``."""
    new = []
    for text in set(wanted) - known.keys():
        if (ids := older.get(text)) is None:
            new.append(text)
        else:
            known[text] = ids
    return new


@lru_cache(maxsize=1)
def codec(path: str) -> PairCodec:
    """The vocabulary at ``path``, loaded once per process."""
    return PairCodec(path)


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema if f.name != name), T.StructField(name, kind)])


def encoded(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Every row of ``docs`` with the token IDs of column ``text`` in a new last column ``ids`` (replacing one of that name)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.select([n for n in batch.schema.names if n != ids])
            row, lists, held = 0, [], 0
            for found in codec(vocabulary).encode(v.as_py() for v in batch.column(text)):
                lists.append(found)
                held += len(found)
                if held >= SLICE_CHARS or row + len(lists) == batch.num_rows:
                    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
                    column = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(lists), pa.int32()))
                    yield pa.RecordBatch.from_arrays([*kept.slice(row, len(lists)).columns, column], names=[*kept.schema.names, ids])
                    row, lists, held = row + len(lists), [], 0

    return docs.mapInArrow(encode, _with_column(docs, ids, T.ArrayType(T.IntegerType())))


def decoded(rows: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Every row of ``rows`` with the text of the token IDs in column ``ids`` in a new last column ``text``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.select([n for n in batch.schema.names if n != text])
            yield pa.RecordBatch.from_arrays([*kept.columns, codec(vocabulary).decode(batch.column(ids))], names=[*kept.schema.names, text])

    return rows.mapInArrow(decode, _with_column(rows, text, T.StringType()))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its IDs and of the text they decode to.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` on every executor; it defaults to TOKENIZER_DIR.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return decoded(encoded(docs, path).drop("text"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )

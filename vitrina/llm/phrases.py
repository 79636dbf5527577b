"""Phrases whose words stand together more often than their parts suggest.

Phrases of up to five words are mined by Toivonen's method. A sample of the
documents proposes the frequent phrases. One pass over all documents then
counts the proposed ones and their negative border: the phrases that weren't
proposed although both their first and their last words but one were. If one of
the border turns out to be frequent, longer phrases may hang on it, so another
pass counts what has newly come within reach, until a pass adds nothing. The
sample decides only how many passes that takes, never the result.

During these passes a phrase is a 64-bit hash, and the proposed set is a bitmap
of fixed size that goes to every task; bits that collide only make further
phrases be counted. With its count, each phrase keeps the hash of one document
that holds it. The last pass reads the words of a phrase there alone, so frequent
phrases aren't spelled out by every task.

Case counts only outside A to Z. Phrases don't reach over punctuation marks or
line ends. NULL and empty texts have no words, and a NULL language is ``und``.
Repeated rows count as often as they occur. Ties are broken by the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.storage import stored
from vitrina.llm.tables import read_table
from vitrina.llm.textbytes import LOWER, byte_class, mix, owners, slices, span_hashes, spans

BREAK = byte_class((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
WORD = ~(BREAK | byte_class((0x09, 0x09), (0x20, 0x20)))
BITMAP_BITS = 26
#: Distinct phrases that a task holds before it passes their counts on, and bytes of text it looks at together.
HELD = 1 << 18
SLICE_BYTES = 1 << 19
#: Parts in which the best phrases of a language are looked for before they are compared.
PARTS = 64


class PhraseSet:
    """A bitmap of phrase hashes; it may hold more phrases than were put in, never fewer."""

    def __init__(self, words: np.ndarray | None = None):
        self.words = np.zeros(1 << (BITMAP_BITS - 6), np.uint64) if words is None else words

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseSet:
        """The set of all values of column ``key``; the bitmap's words are put together by Spark."""
        mask = (1 << (BITMAP_BITS - 6)) - 1
        # Two bits for each phrase, from the lower and the upper half of its hash.
        halves = phrases.select(F.explode(F.array("key", F.shiftrightunsigned("key", 32))).alias("half"))
        bits = halves.selectExpr(f"(half >> 6) & {mask}L AS place", "1L << cast(half & 63 AS int) AS bit")
        table = bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
        made = cls()
        made.words[table["place"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
        return made

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = self._bit(hashes)
        found[found] = self._bit(hashes[found] >> np.uint64(32))
        return found

    def _bit(self, half: np.ndarray) -> np.ndarray:
        place = (half >> np.uint64(6)) & np.uint64(len(self.words) - 1)
        return (self.words[place] >> (half & np.uint64(63))) & np.uint64(1) == 1

    def with_(self, other: PhraseSet) -> PhraseSet:
        return PhraseSet(self.words | other.words)

    def covers(self, other: PhraseSet) -> bool:
        return not (other.words & ~self.words).any()


def phrases_in(
    texts: pa.Array, scopes: np.ndarray, longest: int, known: PhraseSet | None = None, before: PhraseSet | None = None
) -> Iterator[tuple]:
    """Every place of a phrase whose first and last words but one are in ``known``, but not both in ``before``.

    Without ``known`` all phrases count; without ``before`` single words do, too. Equal phrases have equal hashes
    if the ``scopes`` of their rows are equal. Yields the hashes, first words and numbers of words of the phrases of
    some texts, and the bytes of the texts with start, end and row of every word.
    """
    for part in slices(texts, SLICE_BYTES):
        data = LOWER[part.data]
        starts, ends, first = spans(part, WORD[data])
        if not len(starts):
            continue
        row = owners(first) + part.first_row
        words = mix(span_hashes(data, starts, ends) ^ scopes[row])
        breaks = np.zeros(len(data) + 1, np.int32)
        np.cumsum(BREAK[data], out=breaks[1:])
        joined = (row[1:] == row[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]])
        hashes = words
        in_known = known.holds(words) if known else np.ones(len(words), bool)
        in_before = before.holds(words) if before else np.zeros(len(words), bool)
        found = [] if before else [(words, np.arange(len(words)))]
        for n in range(2, longest + 1):
            # From three words on, both parts share a word, so they stand in one piece.
            reached = in_known[:-1] & in_known[1:]
            at = np.flatnonzero(reached & joined if n == 2 else reached)
            longer = mix(hashes[at] * np.uint64(0x9E3779B97F4A7C15) + words[at + n - 1] + np.uint64(n))
            new = ~(in_before[at] & in_before[at + 1])
            found.append((longer[new], at[new]))
            hashes, in_known, in_before = np.zeros_like(words), np.zeros(len(words), bool), np.zeros(len(words), bool)
            hashes[at] = longer
            in_known[at] = known.holds(longer) if known else True
            in_before[at] = before.holds(longer) if before else False
        lengths = np.repeat(np.arange(longest - len(found) + 1, longest + 1), [len(h) for h, _ in found])
        yield np.concatenate([h for h, _ in found]), np.concatenate([a for _, a in found]), lengths, data, starts, ends, row


def merged_counts(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """One row per key of columns key, n and document: the sum of n and the smallest document."""
    keys, n, document = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return [keys[starts], np.add.reduceat(n[order], starts), np.minimum.reduceat(document[order], starts)]


def hashed_counts(docs: DataFrame, longest: int, known: PhraseSet | None = None, before: PhraseSet | None = None) -> DataFrame:
    """(key, n, document): how often the phrases that ``phrases_in`` finds occur, and a document that holds them.

    ``docs`` has text, document (a hash of the text) and scope.
    """
    names = ["key", "n", "document"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            scopes, document = batch.column("scope").to_numpy().view(np.uint64), batch.column("document").to_numpy()
            for hashes, first, _, _, _, _, row in phrases_in(batch.column("text"), scopes, longest, known, before):
                keys, at, n = np.unique(hashes, return_index=True, return_counts=True)
                parts.append([keys.view(np.int64), n, document[row[first[at]]]])
                held += len(keys)
                if held > 2 * HELD:
                    parts = [merged_counts(parts)]
                    held = len(parts[0][0])
                    if held > HELD:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in parts[0]], names=names)
                        parts, held = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged_counts(parts)], names=names)

    counts = docs.mapInArrow(count, "key long, n long, document long")
    return counts.groupBy("key").agg(F.sum("n").alias("n"), F.min("document").alias("document"))


def frequent_phrases(docs: DataFrame, longest: int, least: int, fraction: float, seed: int) -> DataFrame:
    """(key, n, document) of all phrases that occur ``least`` times or more."""
    # In the sample, a phrase at the limit is expected ``least * fraction`` times; most such phrases reach 60% of that.
    sampled = hashed_counts(docs.sample(fraction, seed), longest)
    known, before, found = PhraseSet.of(sampled.where(F.col("n") >= 0.6 * least * fraction)), None, None
    while True:
        counted = stored(hashed_counts(docs, longest, known, before).where(F.col("n") >= least), "phrase-counts")
        found = found.unionByName(counted) if found else counted
        frequent = PhraseSet.of(counted)
        if known.covers(frequent):
            return found
        before, known = known, known.with_(frequent)


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100, fraction: float = 1 / 16, seed: int = 11) -> DataFrame:
    """(lang, phrase, words, n) for all phrases of up to ``longest`` words that occur ``least`` times in their language.

    ``docs`` has lang and text. The row of a language with a NULL phrase has the number of its words. ``fraction`` of
    the documents propose phrases.
    """
    scoped = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    scoped = scoped.withColumns({"scope": F.xxhash64("lang"), "document": F.xxhash64("text")})
    found = frequent_phrases(scoped, longest, least, fraction, seed)
    frequent, places = PhraseSet.of(found), PhraseSet.of(found.selectExpr("key ^ document AS key"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, document = batch.column("lang"), batch.column("document").to_numpy().view(np.uint64)
            scopes = batch.column("scope").to_numpy().view(np.uint64)
            spelled, totals = {}, {}
            for hashes, first, length, data, starts, ends, row in phrases_in(batch.column("text"), scopes, longest, frequent):
                for r, n in zip(*np.unique(row, return_counts=True)):
                    lang = langs[int(r)].as_py()
                    totals[lang] = totals.get(lang, 0) + int(n)
                wanted = np.flatnonzero(frequent.holds(hashes))
                wanted = wanted[places.holds(hashes[wanted] ^ document[row[first[wanted]]])]
                keys, at = np.unique(hashes[wanted], return_index=True)
                for key, i in zip(keys.view(np.int64).tolist(), wanted[at].tolist()):
                    if key not in spelled:
                        words = [data[starts[w] : ends[w]].tobytes() for w in range(first[i], first[i] + length[i])]
                        spelled[key] = (langs[int(row[first[i]])].as_py(), b" ".join(words).decode())
            rows = [(key, *text, None) for key, text in spelled.items()] + [(None, lang, None, n) for lang, n in totals.items()]
            kinds = {"key": pa.int64(), "lang": pa.string(), "phrase": pa.string(), "total": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], names=[*kinds])

    texts = stored(scoped.mapInArrow(spell, "key long, lang string, phrase string, total long"), "phrase-texts")
    totals = texts.where("key IS NULL").groupBy("lang").agg(F.sum("total").alias("n"))
    once = texts.where("key IS NOT NULL").groupBy("key").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))
    named = found.join(once, "key").select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "n")
    return named.unionByName(totals.select("lang", F.lit(None).cast("string").alias("phrase"), F.lit(None).cast("int").alias("words"), "n"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    A phrase of a occurrences is cut after each of its words; the cut into parts of l and r occurrences scores
    floor(1000 * a * n / (l * r)), n being the words of the language. The lowest score counts, and of equal ones that
    of the earliest cut. Phrases that occur only inside a longer one are left out. Columns: lang, rank, phrase, a, l, r, n, score.
    """
    counts = stored(phrase_counts(docs.select("lang", "text"), longest, least), "phrases")
    found = counts.where("phrase IS NOT NULL").select("lang", "phrase", F.col("n").alias("a"), "words")
    parts = found.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    several = found.where("words > 1").withColumn("split", F.split("phrase", " "))

    inner = "transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(split, i, m), ' ')))"
    inside = several.where("words > 2").selectExpr("lang", f"explode(array_distinct(flatten({inner}))) AS phrase", "a AS longer")
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = several.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")

    cuts = own.select("lang", "phrase", "a", "words", "split", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.selectExpr(
        "lang", "phrase", "a", "k", "array_join(slice(split, 1, k), ' ') AS left_part", "array_join(slice(split, k + 1, words), ' ') AS right_part"
    )
    # A row per language; the number of languages is that of different values in the documents, so Spark picks the join.
    totals = counts.where("phrase IS NULL").select("lang", F.col("n").alias("n"))
    scored = (
        cuts.join(parts.toDF("lang", "left_part", "l"), ["lang", "left_part"])
        .join(parts.toDF("lang", "right_part", "r"), ["lang", "right_part"])
        .join(totals, "lang")
        .withColumn("score", F.expr("(1000 * cast(a AS decimal(18,0)) * cast(n AS decimal(16,0))) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))"))
    )
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rows = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    apart = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*best)
    rows = rows.withColumn("place", F.row_number().over(apart)).where(F.col("place") <= top)
    return (
        rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
        .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return collocations(read_table(spark, data_dir, "documents", "lang", "text"))

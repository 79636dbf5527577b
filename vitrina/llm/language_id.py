"""Language identification by multinomial naive Bayes over hashed character n-grams.

The n-gram counts of labelled texts are summed by Spark into one row per
language and hash bucket. Their logarithms form a small matrix (languages x
buckets) that is broadcast; a batch of texts is scored by looking up the rows
of all its n-grams at once in numpy and summing them per text.

Training uses at most about ``max_texts`` texts of each language, chosen by a
hash of the document ID. NULL texts and texts without a letter get ``und`` and
score 0, as does every text when nothing could be learned. Ties go to the
language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import textbytes as tb
from vitrina.llm.tables import read_table

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"
LETTER = tb.byte_class((ord("A"), ord("Z")), (ord("a"), ord("z")))
#: Log-probabilities are kept as whole thousandths, so sums don't depend on their order.
UNIT = 1000


def ngram_buckets(texts: tb.Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: the bucket of every n-gram, and per text the index of its first one."""
    data = np.where(LETTER[texts.data] | (texts.data >= 0x80), tb.LOWER[texts.data], np.uint8(0x20))
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    offsets = np.concatenate([[0], np.cumsum(texts.per_text((texts.data & 0xC0) != 0x80))])
    code = np.zeros(len(chars), np.uint64)
    for order in range(1, max(ORDERS) + 1):
        n = len(chars) - order + 1
        if n <= 0:
            return
        code = code[:n] * np.uint64(0x100000001B3) + chars[order - 1 :] + np.uint64(order)
        if order in ORDERS:
            owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
            inside = owner[:n] == owner[order - 1 :]
            first = np.searchsorted(owner[:n][inside], np.arange(len(texts) + 1))
            yield (tb.mix(code[inside]) & np.uint64(BUCKETS - 1)).astype(np.int64), first


def has_letter(texts: tb.Texts) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    found = texts.per_text(LETTER[texts.data]) > 0
    for i in np.flatnonzero(~found & (texts.per_text(texts.data >= 0x80) > 0)):
        found[i] = any(map(str.isalpha, texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode("utf-8", "replace")))
    return found


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[bucket, language]`` and ``prior[language]`` in thousandths."""

    languages: list[str]
    log_prob: np.ndarray
    prior: np.ndarray

    def score(self, texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The most likely language of each text (its index) and its posterior."""
        total = np.tile(self.prior, (len(texts), 1))
        for bucket, first in ngram_buckets(texts):
            for i in range(len(self.languages)):
                total[:, i] += tb.run_sums(self.log_prob[i][bucket], first)
        best = total.argmax(axis=1)
        apart = (total - total.max(axis=1, keepdims=True)) / UNIT
        return best, 1 / np.exp(np.maximum(apart, -700)).sum(axis=1)


def ngram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) over the n-grams of all rows of (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for texts in tb.slices(batch.column(1)):
                here = langs[texts.first_row : texts.first_row + len(texts)]
                for bucket, first in ngram_buckets(texts):
                    of = np.repeat(here, np.diff(first))
                    for lang in set(here):
                        known = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                        known += np.bincount(bucket[of == lang], minlength=BUCKETS)
        for lang, n in counts.items():
            hit = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(hit), pa.string()), pa.array(hit), pa.array(n[hit])], names=["lang", "bucket", "n"]
            )

    counted = labelled.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, max_texts: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on rows of (doc_id, lang, text) with a language and a text.

    The driver receives one row per language and bucket, whatever the corpus holds.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.int64), np.zeros(0, np.int64))
    share = F.element_at(
        F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_texts / n))]), F.col("lang")
    )
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    languages = sorted(sizes)
    counts = np.zeros((len(languages), BUCKETS))
    rows = ngram_counts(chosen).toPandas()
    place = {lang: i for i, lang in enumerate(languages)}
    counts[rows["lang"].map(place).to_numpy(int), rows["bucket"].to_numpy(int)] = rows["n"]
    smooth = counts + smoothing
    log_prob = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    prior = np.log(np.array([sizes[x] for x in languages]) / sum(sizes.values()))
    return LanguageModel(languages, np.rint(log_prob * UNIT).astype(np.int64), np.rint(prior * UNIT).astype(np.int64))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every row; only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            langs, scores = [np.zeros(0, object)], [np.zeros(0)]
            for texts in tb.slices(batch.column(1)):
                sure = has_letter(texts) & bool(known.languages)
                best, score = known.score(texts) if known.languages else (np.zeros(len(texts), int), np.zeros(len(texts)))
                langs.append(names[np.where(sure, best, len(known.languages))])
                scores.append(np.where(sure, score, 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(langs), pa.string()), pa.array(np.concatenate(scores))],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by ID, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the part that was held out of training marked."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

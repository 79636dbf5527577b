"""Quality rules learned from labelled documents.

Text statistics are computed for every document. A decision list is learned
from the labelled ones by sequential covering: a rule, a conjunction of
thresholds such as ``symbols_per_word > 0.4 and repeat_share > 0.2``, is grown
on one part of the rows while it gains information, pruned on the other part,
and kept only if it is precise there; the rows it covers are removed and the
next rule is learned from the rest. The ordered rules become one Spark
conditional expression, so judging documents is a plain column.

Null and empty texts have zero statistics and fail the base rule. Repeated
rows and equal statistics are judged alike. With no labels, or none of low
quality, the list is empty and only the base rule applies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import textbytes as tb
from vitrina.llm.storage import stored
from vitrina.llm.tables import read_table

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits",
)
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
CAPITAL = tb.byte_class((ord("A"), ord("Z")))
DIGIT = tb.byte_class((ord("0"), ord("9")))
CONTINUATION = tb.byte_class((0x80, 0xBF))

#: Ratios that rules may test, each a quotient of two statistics.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def slice_statistics(texts: tb.Texts) -> dict[str, np.ndarray]:
    """The statistics of every text of a slice."""
    data = texts.data
    member = tb.WORD[data]
    starts, ends, first = tb.spans(texts, member)
    words = np.diff(first)
    owner = tb.owners(first)

    h = tb.span_hashes(data, starts, ends)
    repeated = np.zeros(len(h), bool)
    if len(h) >= 3:
        inside = np.flatnonzero(owner[2:] == owner[:-2])
        window = h[inside] + tb.mix(h[inside + 1] + tb.mix(h[inside + 2]))
        _, code, times = np.unique(tb.scoped(window, owner[inside]), return_inverse=True, return_counts=True)
        again = inside[times[code] > 1]
        for step in range(3):
            repeated[again + step] = True

    line_start, line_end, line_first = tb.spans(texts, data != ord("\n"))
    word_before = np.searchsorted(starts, line_start)
    filled = np.searchsorted(starts, line_end) > word_before
    line_owner = tb.owners(line_first)[filled]
    line_hash = tb.scoped(tb.span_hashes(data, line_start[filled], line_end[filled]), line_owner)
    _, kept = np.unique(line_hash, return_index=True)
    lines = np.bincount(line_owner, minlength=len(texts))
    return {
        "n_words": words,
        "word_chars": texts.per_text(member & ~CONTINUATION[data]),
        "n_symbols": texts.per_text(SYMBOL[data]),
        "n_dup_lines": lines - np.bincount(line_owner[kept], minlength=len(texts)),
        "n_repeat_words": tb.run_sums(repeated, first),
        "n_lines": lines,
        "n_capitals": texts.per_text(CAPITAL[data]),
        "n_digits": texts.per_text(DIGIT[data]),
    }


def text_statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row and the statistics of its whole text."""
    source = docs.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)], F.col(text).alias("_text"))
    fields = ", ".join(f"_k{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [slice_statistics(s) for s in tb.slices(batch.column(len(keep)))]
            columns = [
                pa.array(np.concatenate([p[name] for p in parts]) if parts else [], pa.int64()) for name in STATISTICS
            ]
            names = [f"_k{i}" for i in range(len(keep))] + list(STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(keep))] + columns, names=names)

    out = source.mapInArrow(measure, f"{fields}, " + ", ".join(f"{name} long" for name in STATISTICS))
    return out.select(*[F.col(f"_k{i}").alias(c) for i, c in enumerate(keep)], *STATISTICS)


@dataclass(frozen=True)
class Condition:
    ratio: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        value = rows[self.ratio].to_numpy()
        return value > self.threshold if self.above else value <= self.threshold

    def column(self) -> Column:
        value = ratio_column(self.ratio)
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def ratio_column(name: str) -> Column:
    """A ratio of two statistics; 0 where the text has nothing to divide by."""
    top, bottom = RATIOS[name]
    return F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom)).otherwise(F.lit(0.0))


def covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    hit = np.ones(len(rows), bool)
    for condition in rule:
        hit &= condition.holds(rows)
    return hit


def _best_condition(rows: pd.DataFrame, low: np.ndarray, n_cuts: int) -> tuple[float, Condition | None]:
    """The threshold with the largest information gain towards low quality."""
    share = low.mean()
    best: tuple[float, Condition | None] = (0.0, None)
    for ratio in RATIOS:
        value = rows[ratio].to_numpy()
        for cut in np.unique(np.quantile(value, np.linspace(0, 1, n_cuts + 2)[1:-1])):
            for above in (True, False):
                hit = value > cut if above else value <= cut
                good = int((hit & low).sum())
                if good:
                    gain = good * (np.log2(good / hit.sum()) - np.log2(share))
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(ratio, above, float(cut)))
    return best


def _grow(rows: pd.DataFrame, low: np.ndarray, max_conditions: int, n_cuts: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions and low.any() and not low.all():
        _, condition = _best_condition(rows, low, n_cuts)
        if condition is None:
            break
        hit = condition.holds(rows)
        rule += (condition,)
        rows, low = rows[hit], low[hit]
    return rule


def _prune(rule: Rule, rows: pd.DataFrame, low: np.ndarray) -> Rule:
    """Drop final conditions while that does not lower (hits - errors) / covered."""

    def worth(candidate: Rule) -> float:
        hit = covered(candidate, rows)
        return (2 * (hit & low).sum() - hit.sum()) / max(1, hit.sum())

    best = rule
    for length in range(len(rule) - 1, 0, -1):
        if worth(rule[:length]) >= worth(best):
            best = rule[:length]
    return best


def learn_rules(
    labelled: pd.DataFrame,
    low: np.ndarray,
    min_precision: float = 0.95,
    min_covered: int = 5,
    max_rules: int = 20,
    max_conditions: int = 4,
    n_cuts: int = 40,
    seed: int = 7,
) -> list[Rule]:
    """Ordered rules for low quality, learned by sequential covering.

    ``labelled`` holds the ratios of the labelled rows and ``low`` marks those
    of low quality. A rule must keep ``min_precision`` on all remaining rows
    and on the part it was pruned on.
    """
    rules: list[Rule] = []
    growing = np.random.default_rng(seed).random(len(labelled)) < 2 / 3
    left = np.ones(len(labelled), bool)
    while len(rules) < max_rules and (left & low & growing).sum() >= min_covered:
        grow, prune = left & growing, left & ~growing
        rule = _grow(labelled[grow], low[grow], max_conditions, n_cuts)
        if not rule:
            break
        rule = _prune(rule, labelled[prune], low[prune])
        hit = covered(rule, labelled) & left
        parts = (hit, hit & ~growing)
        if hit.sum() < min_covered or any((p & low).sum() < min_precision * p.sum() for p in parts):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def first_match(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that a document meets, else NULL."""
    out = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        test = F.lit(True)
        for condition in rules[number - 1]:
            test = test & condition.column()
        out = F.when(test, F.lit(number)).otherwise(out)
    return out


def fit_rules(statistics: DataFrame, labels: DataFrame, max_labelled: int = 40_000, **options) -> list[Rule]:
    """Learn the rules from at most about ``max_labelled`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 is low). Larger label tables
    are thinned by a hash of the document ID, so the driver holds a bounded
    table and reruns see the same rows.
    """
    known = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
    )
    share = min(1.0, max_labelled / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (
        statistics.where(F.col("n_words") > 0)
        .join(known, "doc_id")
        .select("doc_id", "quality", *[ratio_column(r).alias(r) for r in RATIOS])
        .toPandas()
        .sort_values(["doc_id", *RATIOS], ignore_index=True)
    )
    return learn_rules(rows, (rows["quality"] == 0).to_numpy(), **options)


def judge(statistics: DataFrame, rules: list[Rule], min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rule`` (the learned rule that rejects, else NULL).

    The base rule fails texts under ``min_words`` words and texts with more than
    ``max_repeat_percent`` percent of their words in repeated three-word windows.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return (
        statistics.withColumn("base_failed", failed)
        .withColumn("rule", first_match(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def document_verdicts(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document, rules learned from ``labels``."""
    statistics = stored(text_statistics(docs), "statistics")
    return judge(statistics, fit_rules(statistics, labels))


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rule and the rules learned from ``labels``."""
    rules = fit_rules(text_statistics(docs), labels)
    whole = docs.select(F.struct("*").alias("document"), "text")
    return judge(text_statistics(whole, keep=("document",)), rules).where("kept").select("document.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep for training: one row per document with its statistics and verdict."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    judged = document_verdicts(spark, docs, read_table(spark, data_dir, "labels", "doc_id", "quality"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )

"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Whole passes over a source (epochs) come
first; the rest of its budget goes to a weighted random selection after
Efraimidis and Spirakis: a document with quality weight w draws the key
-ln(u) / w, and the documents with the smallest keys are taken until their
sizes reach the budget. The draw u is a hash of the document, so reruns agree.

A source is never sorted as a whole. Its keys fall into ``BINS`` ranges whose
sizes are summed first. The ranges are even in the logarithm of the key, so that
the large keys of low weights spread over many of them, too. Only the one range in which the budget ends is ranked
document by document, so a source with a third of all rows spreads evenly.

A NULL text has size 0 and is never taken; NULL is a source of its own and
comes last. Rows that are equal in ID, text and source may share the last
place in any order. A source without words gets no budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.storage import stored
from vitrina.llm.tables import read_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
BINS = 4096
#: Logarithms of the keys between which the ranges lie; the outer ranges take what is beyond.
LOG_KEYS = (-12, 12)


def quality_weight(text: Column, size: Column) -> Column:
    """Between 0 and 1: falls with the number of markup symbols per word."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.when(size > 0, 1 / (1 + 5 * symbols / size)).otherwise(F.lit(1.0))


def sized_documents(docs: DataFrame, seed: int) -> DataFrame:
    """ID, source, size in words and sampling key of every document."""
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash"), draw.alias("_u"), "text",
    )
    key = -F.log("_u") / quality_weight(F.col("text"), F.col("size"))
    low, high = LOG_KEYS
    place = F.floor((F.log(key) - low) * (BINS / (high - low)))
    return sized.select(
        "doc_id", "source", "size", "text_hash", key.alias("key"),
        F.greatest(F.lit(0), F.least(F.lit(BINS - 1), place)).cast("int").alias("bin"),
    )


def source_targets(
    totals: DataFrame, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """Word budget of every source; ``totals`` has source and source_size, a row per source.

    Sources in code-point order take the weights in turn and share ``share``
    times all words. A budget stops at ``max_epochs`` times its source, and the
    excess goes to the others by weight. That fixed point is a common level L
    with budget = min(limit, weight * L), found from sums over the sources
    sorted by limit / weight.
    """
    everything = Window.partitionBy()
    in_order = everything.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    fill = everything.orderBy("fills_at", F.col("source").asc_nulls_last())
    return (
        totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
        .withColumn("limit", max_epochs * F.col("source_size"))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("all_words", share * F.sum("source_size").over(everything))
        .withColumn("before", F.coalesce(F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("all_words") - F.col("before")) / F.col("open_weight"))
        .withColumn("level", F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(everything))
        .select(
            "source", "source_size",
            F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """How often the mix takes every document.

    Returns doc_id, text_hash, source, size, source_size, target and ``copies``.
    The document in which a budget ends is taken if at least half of it fits.
    """
    sized = stored(sized_documents(docs, seed), "sizes")
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    totals = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    targets = source_targets(totals, weights, share, max_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    )
    so_far = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    placed = bins.withColumn("before", F.coalesce(F.sum("bin_size").over(so_far), F.lit(0))).alias("b")
    plan = placed.join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        F.col("b.source").alias("_source"), F.col("bin").alias("_bin"), "before", "bin_size", "source_size", "target",
        "epochs", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest"),
    )
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bin") == F.col("_bin")))
    ends_here = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("bin_size") > F.col("rest"))
    within = Window.partitionBy("source", "bin").orderBy("key", "doc_id", "text_hash")
    reached = F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    whole = rows.where(~ends_here).withColumn("extra", (F.col("before") < F.col("rest")).cast("int"))
    last = rows.where(ends_here).withColumn("extra", (reached <= F.col("rest")).cast("int"))
    return whole.unionByName(last).select(
        "doc_id", "text_hash", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("epochs") + F.col("extra")).otherwise(F.lit(0)).cast("int").alias("copies"),
    )


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken."""
    copies = (
        mix_sources(docs, **options).where("copies > 0")
        .groupBy("doc_id", "text_hash", "source").agg(F.max("copies").alias("copies"))
    )
    same = (
        F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.text_hash"))
        & F.col("d.source").eqNullSafe(F.col("c.source"))
    )
    each = F.explode(F.sequence(F.lit(1), F.col("c.copies")))
    return docs.alias("d").join(copies.alias("c"), same).select(F.struct("d.*").alias("d"), each).select("d.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents", "doc_id", "source", "text"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )

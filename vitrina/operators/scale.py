"""Building blocks that keep skewed or large groups off a single task.

* ``smallest_by_hash`` takes exactly the n rows with the smallest hash per
  stratum without a global sort or a large ``limit``: a histogram over the top
  16 hash bits (at most 65,536 rows per stratum) locates the boundary bucket,
  and only that bucket's rows are ranked.
* ``number_copies`` numbers identical rows 1..m. Copies are counted with a
  partial aggregate, and a group of copies larger than ``chunk`` is expanded
  from several tasks, so one huge group of identical rows never lands on one
  task.
* ``salted_join`` splits hot join keys over several tasks. Only keys with
  more than ``rows_per_task`` rows on the big side are salted; the small side
  is replicated once per salt of its key.
* ``join_in_place`` joins the rows of hot keys where they lie, by broadcasting
  what those few keys match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 16


def hash_bucket_of_hex(hex_col: Column) -> Column:
    """Top 16 bits of a lower-case hex digest, as 0..65535."""
    return F.conv(F.substring(hex_col, 1, 4), 16, 10).cast("int")


def hash_bucket_of_long(h: Column) -> Column:
    """Top 16 bits of a 64-bit hash, as 0..65535 (unsigned)."""
    return F.shiftrightunsigned(h, 64 - HASH_BUCKET_BITS).cast("int")


def smallest_by_hash(
    df: DataFrame,
    order_col: str,
    n: int | Column,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Keep the ``n`` rows with the smallest ``order_col`` in every stratum.

    ``order_col`` is a hex digest (string) or a 64-bit hash (long); ``n`` is a
    number or a column of the strata. Strata with fewer rows keep all of them.
    Hash values are assumed distinct; ties would be broken arbitrarily.
    """
    strata = list(strata)
    dtype = df.schema[order_col].dataType.typeName()
    if dtype == "string":
        bucket = hash_bucket_of_hex(F.col(order_col))
    else:
        bucket = hash_bucket_of_long(F.col(order_col))
    keyed = df.withColumn("_bucket", bucket)
    n_col = n if isinstance(n, Column) else F.lit(int(n))

    hist = keyed.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    by_bucket = (Window.partitionBy(*strata) if strata else Window.partitionBy()).orderBy("_bucket")
    hist = hist.withColumn(
        "_before", F.coalesce(F.sum("_rows").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if isinstance(n, Column):
        hist = hist.withColumn("_n", n_col)
    else:
        hist = hist.withColumn("_n", n_col.cast("long"))
    plan = hist.select(
        *strata,
        "_bucket",
        F.when(F.col("_before") + F.col("_rows") <= F.col("_n"), F.lit(-1))
        .when(F.col("_before") < F.col("_n"), F.col("_n") - F.col("_before"))
        .otherwise(F.lit(0))
        .alias("_take"),
    ).where(F.col("_take") != 0)

    joined = keyed.join(plan, [*strata, "_bucket"])
    whole = joined.where(F.col("_take") == -1)
    boundary = joined.where(F.col("_take") > 0)
    in_bucket = Window.partitionBy(*strata, "_bucket").orderBy(order_col)
    boundary = boundary.withColumn("_pos", F.row_number().over(in_bucket)).where(
        F.col("_pos") <= F.col("_take")
    ).drop("_pos")
    return whole.unionByName(boundary).drop("_bucket", "_take")


def number_copies(df: DataFrame, cols: Sequence[str], chunk: int = 100_000, name: str = "copy_no") -> DataFrame:
    """Every row of ``df`` with ``name`` = 1..m among its identical copies.

    The result is the same multiset of rows plus a number, so identical rows
    become distinguishable, and it does not depend on input order.
    """
    cols = list(cols)
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    small = grouped.where(F.col("_m") <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_m"))).alias(name)
    )
    big = (
        grouped.where(F.col("_m") > chunk)
        .select(*cols, "_m", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_m") - 1) / chunk))).alias("_c"))
        .repartition(*[F.col(c) for c in cols], F.col("_c"))
        .select(
            *cols,
            F.explode(
                F.sequence(F.col("_c") * chunk + 1, F.least((F.col("_c") + 1) * chunk, F.col("_m")))
            ).alias(name),
        )
    )
    return small.unionByName(big)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    spread_by: Column,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Inner equi-join on ``keys`` that spreads hot keys of ``big`` over tasks.

    A key with r rows on the big side gets ``ceil(r / rows_per_task)`` salts;
    big rows pick a salt from ``spread_by`` (a hash of another column) and the
    matching small rows are repeated once per salt. The hot-key table has at
    most ``rows(big) / rows_per_task`` rows; adaptive execution broadcasts it
    only when its measured size is under the broadcast threshold.
    """
    keys = list(keys)
    hot = (
        big.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_r"))
        .where(F.col("_r") > rows_per_task)
        .select(*keys, F.ceil(F.col("_r") / F.lit(rows_per_task)).cast("int").alias("_salts"))
    )
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    big_s = big.join(hot, keys, "left").withColumn("_salt", F.pmod(spread_by, salts).cast("int")).drop("_salts")
    small_s = (
        small.join(hot, keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
        .drop("_salts")
    )
    return big_s.join(small_s, [*keys, "_salt"]).drop("_salt")


def join_in_place(big: DataFrame, small: DataFrame, key: str, how: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """``big.join(small, key, how)`` for "left" and "left_semi", without gathering the rows of a hot key.

    Few keys have more than ``rows_per_task`` rows of ``big``. They and their
    rows of ``small`` (about one each) are broadcast; all others are joined as usual.
    """
    hot = F.broadcast(big.groupBy(key).agg(F.count(F.lit(1)).alias("_r")).where(F.col("_r") > rows_per_task).select(key))
    matches = F.broadcast(small.join(hot, key, "left_semi"))
    usual = big.join(hot, key, "left_anti").join(small, key, how)
    return usual.unionByName(big.join(hot, key, "left_semi").join(matches, key, how))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order``; Spark plans a ``WindowGroupLimit``
    that keeps only k rows per group before the window shuffle completes."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)

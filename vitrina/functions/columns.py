"""Column expressions shared by the cleaning, feature and analytics operators.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so the
work stays inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTICLE_ID_WIDTH = 10

# Unicode White_Space: every space separator plus the ASCII and C1 controls
# that count as white space. Java's plain \s is ASCII only and trim() only
# removes U+0020, so the class is spelled out.
WHITESPACE_CLASS = r"[\p{Z}\t\n\x0B\f\r\x{85}]"
EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Generation labels of the feature pipeline: right-closed age bins.
GENERATION_BINS: tuple[tuple[int, int, str], ...] = (
    (0, 25, "Gen Z"),
    (25, 40, "Millennials"),
    (40, 60, "Gen X"),
    (60, 120, "Seniors"),
)
GENERATION_LABELS: tuple[str, ...] = tuple(label for _, _, label in GENERATION_BINS)

# Generation bins of the sales study (upper edge 100 instead of 120).
STUDY_GENERATION_BINS: tuple[tuple[int, int, str], ...] = (
    (0, 25, "Gen Z"),
    (25, 40, "Millennials"),
    (40, 60, "Gen X"),
    (60, 100, "Seniors"),
)

# Colour study per generation: "Adults" replaces "Gen X".
COLOUR_GENERATION_BINS: tuple[tuple[int, int, str], ...] = (
    (0, 25, "Gen Z"),
    (25, 40, "Millennials"),
    (40, 60, "Adults"),
    (60, 120, "Seniors"),
)

# Age bands of the category study: right-closed bins 0, 19, 29, 39, 49, 100.
AGE_BANDS: tuple[tuple[int, int, str], ...] = (
    (0, 19, "<20"),
    (19, 29, "20-29"),
    (29, 39, "30-39"),
    (39, 49, "40-49"),
    (49, 100, "50+"),
)

# Southern-hemisphere seasons by month, with their codes.
SEASONS: tuple[tuple[tuple[int, ...], str, int], ...] = (
    ((12, 1, 2), "Summer", 1),
    ((3, 4, 5), "Autumn", 2),
    ((6, 7, 8), "Winter", 3),
    ((9, 10, 11), "Spring", 4),
)


def pad_article_id(col: Column | str, width: int = ARTICLE_ID_WIDTH) -> Column:
    """Left-pad an ID with zeros to ``width``; longer IDs are kept whole.

    ``lpad`` truncates longer input, so it only applies to shorter values.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def normalize_text(col: Column | str) -> Column:
    """NULL becomes 'unknown', then Unicode edge white space goes, then lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(F.coalesce(c, F.lit("unknown")), EDGE_WHITESPACE, ""))


def right_closed_bins(col: Column | str, bins: Sequence[tuple[int, int, str]]) -> Column:
    """Label a numeric column with right-closed bins ``(lo, hi]``; NULL outside all bins."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi, label in bins:
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def label_order(col: Column | str, labels: Sequence[str]) -> Column:
    """1-based position of a label in ``labels``; NULL for anything else."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, label in enumerate(labels, start=1):
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def season_name(month: Column) -> Column:
    expr = None
    for months, name, _ in SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def season_code(month: Column) -> Column:
    expr = None
    for months, _, code in SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def weekday_name(date_col: Column) -> Column:
    """Full English day name ('Monday'); ``dayname`` only gives 'Mon'."""
    return F.date_format(date_col, "EEEE")


def weekday_number(date_col: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(date_col) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def seeded_md5(seed: int | str, key: Column) -> Column:
    """Lower-case hex md5 of ``seed + ':' + key``: the reproducible sampling order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def unit_hash(seed: int, cols: Sequence[Column]) -> Column:
    """Seeded 64-bit hash of a row's values; the random order of a sampler."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation that is NULL, not an error, for a constant input.

    Only rows where both values are present count.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    denom = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(denom > 0, F.try_divide(F.covar_samp(xs, ys), denom))


def normal_interval(mean: Column, std: Column, rows: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Mean minus and plus ``z`` standard errors; NULL for fewer than two rows."""
    half = F.lit(z) * std / F.sqrt(rows.cast("double"))
    ok = rows >= 2
    return F.when(ok, mean - half), F.when(ok, mean + half)

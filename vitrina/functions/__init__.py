"""Reusable column expressions (padding, text normalisation, bins, seasons, hashes)."""

from vitrina.functions.columns import (
    AGE_BANDS,
    COLOUR_GENERATION_BINS,
    GENERATION_BINS,
    GENERATION_LABELS,
    SEASONS,
    STUDY_GENERATION_BINS,
    label_order,
    normal_interval,
    normalize_text,
    pad_article_id,
    right_closed_bins,
    safe_corr,
    season_code,
    season_name,
    seeded_md5,
    unit_hash,
    weekday_name,
    weekday_number,
)

__all__ = [
    "AGE_BANDS",
    "COLOUR_GENERATION_BINS",
    "GENERATION_BINS",
    "GENERATION_LABELS",
    "SEASONS",
    "STUDY_GENERATION_BINS",
    "label_order",
    "normal_interval",
    "normalize_text",
    "pad_article_id",
    "right_closed_bins",
    "safe_corr",
    "season_code",
    "season_name",
    "seeded_md5",
    "unit_hash",
    "weekday_name",
    "weekday_number",
]

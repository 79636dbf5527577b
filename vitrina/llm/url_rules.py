"""URL filtering by host rules and by association rules learned from their verdicts.

A few written rules (host and path prefix) decide part of the URLs. From those
decisions, FP-growth mines combinations of URL tokens (host labels, path
segments, query keys) that nearly always go with one verdict. Combinations with
enough support and confidence judge the URLs that no written rule fits: each is
indexed by one of its tokens, and an URL looks up its own tokens there.

URLs are compared as distinct (host, path, query keys), so repeated pages cost
one look-up. An URL that no combination fits gets the ``default`` verdict, as
do NULL and malformed URLs. The most confident combination wins, then the one
with more support, then ``block``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.storage import stored
from vitrina.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class HostRule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    HostRule("allow", "org", "/"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
)


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path and query; empty strings without a ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return host, path, F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1)


def matching_rule(rules: Sequence[HostRule]) -> Column:
    """The longest rule that fits the columns host and path, as (verdict, rule), else NULL."""
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))) & F.startswith("path", F.lit(r.path))
        out = F.when(fits, F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule"))).otherwise(out)
    return out


def url_tokens() -> Column:
    """Distinct tokens of host, path and query_keys, each marked with where it stands."""
    hosts = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    steps = F.transform(F.split("path", "/"), lambda x: F.concat(F.lit("path:"), x))
    keys = F.transform(F.split("query_keys", ","), lambda x: F.concat(F.lit("query:"), x))
    return F.filter(F.array_distinct(F.concat(hosts, steps, keys)), lambda x: ~F.endswith(x, F.lit(":")))


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.9) -> DataFrame:
    """Token combinations that go with a verdict: tokens, verdict, confidence, support.

    ``labelled`` has tokens and verdict. The number of combinations is bounded
    by the support, not by the number of URLs.
    """
    schema = "tokens array<string>, verdict string, confidence double, support double"
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    if items.isEmpty():
        return labelled.sparkSession.createDataFrame([], schema)
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    return mined.associationRules.where(
        F.startswith(F.col("consequent")[0], F.lit("="))
        & ~F.exists("antecedent", lambda x: F.startswith(x, F.lit("=")))
    ).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 2, 1000).alias("verdict"),
        "confidence", "support",
    )


def judge_by_index(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The best combination for each row of (url_key, tokens): url_key, learned_verdict, confidence."""
    index = rules.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("_needs"), "verdict", "confidence", "support")
    looked_up = urls.select("url_key", "tokens", F.explode("tokens").alias("token")).join(index, "token")
    fits = looked_up.where(F.size(F.array_except("_needs", "tokens")) == 0)
    best = F.max(F.struct("confidence", "support", "verdict")).alias("best")
    return fits.groupBy("url_key").agg(best).select(
        "url_key", F.col("best.verdict").alias("learned_verdict"), F.col("best.confidence").alias("confidence")
    )


def filter_urls(pages: DataFrame, rules: Sequence[HostRule] = SITE_RULES, default: str = "allow", **mining) -> DataFrame:
    """Verdict for every row of (page_id, url), with host, path, the written rule and the learned confidence."""
    host, path, query = split_url(F.col("url"))
    keys = F.array_join(F.array_sort(F.array_distinct(F.transform(F.split(query, "&"), lambda x: F.split(x, "=")[0]))), ",")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), keys.alias("query_keys"))
    rows = rows.withColumn("url_key", F.sha2(F.concat_ws("\x00", "host", "path", "query_keys"), 256))
    rows = stored(rows.withColumn("written", matching_rule(rules)), "urls")
    labelled = rows.where(F.col("written").isNotNull()).select(url_tokens().alias("tokens"), F.col("written.verdict"))
    open_urls = (
        rows.where(F.col("written").isNull() & (F.col("host") != "")).dropDuplicates(["url_key"])
        .select("url_key", url_tokens().alias("tokens"))
    )
    learned = judge_by_index(open_urls, mine_rules(labelled, **mining))
    return rows.join(learned, "url_key", "left").select(
        "page_id", "host", "path", F.col("written.rule").alias("rule"),
        F.coalesce("written.verdict", "learned_verdict", F.lit(default)).alias("verdict"), "confidence",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to keep by their URL: allow or block for every page."""
    return filter_urls(read_table(spark, data_dir, "pages", "page_id", "url"))

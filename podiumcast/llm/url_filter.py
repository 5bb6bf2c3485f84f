"""Judge URLs by host and path rules.

A URL is expanded into every pair of host suffix and path prefix that a rule
could name; the pairs meet the rules in an equi-join on a short digest prefix,
the full digests confirm each match, and the longest matching rule decides.
Each distinct URL is expanded once, and only as deep as the deepest rule, so a
URL of any length makes a bounded number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import ascii_lower

DIGEST_PREFIX = 8


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, and for the paths that
    start with ``path``, which begins and ends with a slash."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"unknown verdict {self.verdict!r}")
        if not self.host or not (self.path.startswith("/") and self.path.endswith("/")):
            raise ValueError(f"a rule needs a host and a path between slashes: {self}")


DEFAULT_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z
    in lower case; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _rule_table(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    rows = [(r.host + r.path, r.verdict) for r in rules]
    table = spark.createDataFrame(rows, "rule string, rule_verdict string").withColumn("rule_digest", _digest(F.col("rule")))
    return table.withColumn("prefix", F.substring("rule_digest", 1, DIGEST_PREFIX))


def _expansions(host: Column, path: Column, labels: int, segments: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each with every path prefix of
    up to ``segments`` slashes."""
    n_labels = F.size(F.split(host, r"\."))
    suffixes = [F.when(n_labels >= n, F.substring_index(host, ".", -n)) for n in range(1, labels + 1)]
    n_slashes = F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
    prefixes = [F.when(n_slashes >= n, F.concat(F.substring_index(path, "/", n), F.lit("/")))
                for n in range(1, segments + 1)]
    return F.array_compact(F.array(*[F.concat(s, p) for s in suffixes for p in prefixes]))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Every row's URL with its host, path, deciding rule and verdict.

    Adds ``host``, ``path``, ``rule`` (host and path of the longest matching
    rule, else null) and ``verdict`` (that rule's, else ``default``); input
    columns of these names are replaced.  A null URL or one without ``://`` has
    an empty host and path and matches no rule.  When two rules name the same
    host and path, the blocking one decides.  Repeated rows are each judged;
    an empty table gives an empty result.
    """
    spark = pages.sparkSession
    table = pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url_col])
    url = F.col(url_col)
    if not rules:
        matched = spark.createDataFrame([], "matched_url string, rule string, rule_verdict string")
    else:
        labels = max(r.host.count(".") + 1 for r in rules)
        segments = max(r.path.count("/") for r in rules)
        distinct = table.select(url.alias("matched_url")).where(F.col("matched_url").isNotNull()).distinct()
        expanded = distinct.select(
            "matched_url",
            F.explode(_expansions(url_host(F.col("matched_url")), url_path(F.col("matched_url")), labels, segments))
            .alias("expression"),
        ).withColumn("digest", _digest(F.col("expression")))
        hits = expanded.withColumn("prefix", F.substring("digest", 1, DIGEST_PREFIX)).join(
            _rule_table(spark, rules), "prefix").where(F.col("digest") == F.col("rule_digest"))
        precedence = F.struct(F.length("rule"), F.col("rule_verdict") == "block", "rule", "rule_verdict")
        matched = hits.groupBy("matched_url").agg(F.max(precedence).alias("best")).select(
            "matched_url", "best.rule", "best.rule_verdict")
    return table.join(matched, url == F.col("matched_url"), "left").select(
        *[table[c] for c in table.columns], url_host(url).alias("host"), url_path(url).alias("path"), "rule",
        F.coalesce("rule_verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages a crawl may keep: host, path, deciding rule and verdict of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")

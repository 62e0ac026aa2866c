"""Judge URLs by rules on a host with its subdomains and a path's beginning.

Every URL is expanded into the host suffixes and path prefixes that could be a
rule. These meet the rules by a short prefix of their digests; full digests
confirm a match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.substring(F.col(url), at + 3, F.length(F.col(url)))).otherwise("")


def url_host(url: str) -> Column:
    """The host (with any port) after the first ``://``, A-Z lower-cased; empty without one."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """The path up to a query or fragment; empty without a host part."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to a table of URLs.

    rules has action, host and path; a rule fits its host and all subdomains
    if the URL's path starts with the rule's. The longest rule wins, at equal
    length a block. Null and unusable URLs have an empty host and path; URLs
    that no rule fits have a null rule and the default verdict. Equal host and
    path are judged once, however many pages have them. A result whose name pages has already is called url_host, url_rule and so on.
    """
    rules = rules.select("action", F.concat("host", "path").alias("rule"), F.size(F.split("host", r"\.")).alias("labels"),
                         F.length("path").alias("depth"))
    parted = pages.select(F.struct(*pages.columns).alias("page"), F.coalesce(url_host(url), F.lit("")).alias("host"),
                          F.coalesce(url_path(url), F.lit("")).alias("path"))
    shapes = rules.select("labels", "depth").distinct().collect()  # few: labels and lengths that rules have, not rules
    labels, depth = F.size(F.split("host", r"\.")), F.length("path")
    forms = [F.when((labels >= s.labels) & (depth >= s.depth),
                    F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.depth))) for s in shapes]
    digest = lambda c: F.sha2(F.col(c), 256)
    rules = rules.select("action", "rule", digest("rule").alias("digest")).withColumn("short", F.substring("digest", 1, 8))
    asked = (parted.select("host", "path").distinct()
             .select("host", "path", F.explode(F.array_compact(F.array(*forms, F.lit(None).cast("string")))).alias("form"))
             .select("host", "path", digest("form").alias("asked")).withColumn("short", F.substring("asked", 1, 8)))
    fitting = asked.join(rules, "short").where("asked = digest")
    winner = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "action", "rule")).alias("winner"))
    judged = parted.join(winner.select("host", "path", "winner.action", "winner.rule"), ["host", "path"], "left")
    found = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "verdict": F.coalesce("action", F.lit(default))}
    kept = [F.col("page")[c].alias(c) for c in pages.columns]
    return judged.select(*kept, *(c.alias(f"url_{name}" if name in pages.columns else name) for name, c in found.items()))


def judge_pages(spark, data_dir: str) -> DataFrame:
    """The verdict on every page's URL by the library's rules: page_id, host, path, rule, verdict."""
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")

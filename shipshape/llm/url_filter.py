"""Judging URLs by a list of host and path rules.

Each URL is expanded into the expressions that a rule for it could have: its
host and every parent domain, with every leading part of its path. Expressions
and rules meet on a short prefix of their digests, so the join moves small
keys of equal size; full digests then confirm the match, and the longest
matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.line_dedup import ascii_lower
from shipshape.llm.tables import read
from shipshape.operators.joins import join_skewed_key_stats

#: Hexadecimal digits of a digest that expressions and rules are joined on.
PREFIX_DIGITS = 8

#: Sites that a crawl of this corpus takes or leaves: verdict, host, start of the path.
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for a null or for text without ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return ascii_lower(host), path


def _folder(path: Column) -> Column:
    """A path up to its last slash: what a rule is looked up by, whatever follows."""
    return F.regexp_extract(path, "^(?s)(.*/)?", 0)


def _prefix(digest: str) -> Column:
    return F.substring(digest, 1, PREFIX_DIGITS)


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``urls`` (columns host and path) with the deciding rule and its verdict.

    ``rules`` has verdict, host and path. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. The longest rule wins;
    of equally long ones that with the longer host, then ``block``. Without a rule,
    ``rule`` is null and the verdict is ``default``. Equal URLs are judged
    once. Rules with a null part fit nothing.
    """
    rules = rules.select(
        F.col("host").alias("r_host"),
        F.col("path").alias("r_path"),
        F.col("verdict").alias("r_verdict"),
        F.sha2(F.concat("host", _folder(F.col("path"))), 256).alias("r_digest"),
    ).where("r_digest is not null")
    # deeper expressions than the deepest rule has cannot match
    labels, folders = rules.agg(
        F.max(F.size(F.split("r_host", "[.]"))), F.max(F.size(F.split("r_path", "/")))
    ).first()
    distinct = urls.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    names, steps = F.split("host", "[.]"), F.split("path", "/")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels or 1))),
        lambda k: F.array_join(F.slice(names, -k, k), "."),
    )
    starts = F.transform(
        F.sequence(F.lit(0), F.least(F.size(steps), F.lit(folders or 1)) - 1),
        lambda k: F.when(k == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(steps, F.lit(1), k), "/"), F.lit("/"))),
    )
    expressions = (
        distinct.select("host", "path", "n", F.explode(hosts).alias("__host"))
        .select("host", "path", "n", "__host", F.explode(starts).alias("__start"))
        .select("host", "path", "n", F.sha2(F.concat("__host", "__start"), 256).alias("digest"))
    )
    order = F.struct(
        F.length(F.concat("r_host", "r_path")), F.length("r_host"), F.col("r_verdict") == "block", F.concat("r_host", "r_path")
    )
    best = (
        expressions.join(rules, _prefix("digest") == _prefix("r_digest"))
        .where((F.col("digest") == F.col("r_digest")) & F.startswith("path", "r_path"))
        .groupBy("host", "path")
        .agg(
            F.first("n").alias("n"),
            F.max_by(F.struct(F.concat("r_host", "r_path").alias("rule"), F.col("r_verdict").alias("verdict")), order).alias("best"),
        )
    )
    judged = join_skewed_key_stats(urls, best, ["host", "path"], "n", "left")
    kept = [F.col(c) for c in urls.columns]
    return judged.select(*kept, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages a crawl may use, by the site rules above."""
    host, path = url_parts(F.col("url"))
    urls = read(spark, folder, "pages").select("page_id", host.alias("host"), path.alias("path"))
    return judge_urls(urls, spark.createDataFrame(SITE_RULES, "verdict string, host string, path string"))

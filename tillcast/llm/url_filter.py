"""Judging of web addresses by what is known of similar paths on the same host.

The paths of each host form a tree.  Segments that vary from page to page become
wildcards, so pages made by one template share a branch.  Sibling branches whose labelled
pages look alike are judged together; a branch is refused when most of its labelled pages
are bad.
"""

from __future__ import annotations

import string
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.staging import stage

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Hosts (with their subdomains) and path starts whose pages are known to be good or bad.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of an address; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, ADDRESS, k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path starts the given one."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start),
                           F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_templates(urls: DataFrame, share: float, least: int) -> DataFrame:
    """Add ``template``: each path's branch in the tree of its host, and ``parent``.

    A segment keeps its text if at least ``least`` pages and a ``share`` of those on the
    branch have it; others become a wildcard, with the extension after a number kept.  The
    tree grows until no branch has ``least`` pages with another segment.
    """
    segments = F.split("path", "/")
    grown = urls.withColumns({"template": F.lit(""), "parent": F.lit("")})
    for level in count(1):
        grown = grown.withColumn("segment", F.get(segments, F.lit(level)))
        sizes = grown.where("segment is not null").groupBy("host", "template", "segment").agg(
            F.count("*").alias("n"))
        branches = sizes.groupBy("host", "template").agg(F.sum("n").alias("total"))
        if branches.where(F.col("total") >= least).isEmpty():
            return grown.drop("segment")
        fixed = (sizes.join(branches, ["host", "template"])
                 .where((F.col("n") >= least) & (F.col("n") >= share * F.col("total")))
                 .select("host", "template", "segment", F.lit(True).alias("fixed")))
        wildcard = F.when(F.col("segment").rlike(r"^[0-9]+(\.[A-Za-z]+)?$"),
                          F.regexp_replace("segment", "^[0-9]+", "{n}")).otherwise("*")
        step = F.when(F.col("segment").isNotNull(), F.concat(
            F.lit("/"), F.when(F.col("fixed"), F.col("segment")).otherwise(wildcard)))
        grown = stage(grown.join(fixed, ["host", "template", "segment"], "left").withColumns({
            "parent": F.when(F.col("fixed"), F.concat("template", F.lit("/*")))
                       .otherwise(F.concat("parent", F.coalesce(step, F.lit("")))),
            "template": F.concat("template", F.coalesce(step, F.lit("")))}).drop("segment", "fixed"),
            "url-templates")


def judge_templates(pages: DataFrame, refuse: float, prior: float, alike: float) -> DataFrame:
    """Smoothed share of bad pages per branch, from the pages whose ``bad`` is known.

    Branches that differ in one fixed segment pool their labels, unless a branch is more
    than ``alike`` standard errors away from the pool.
    """
    own = pages.groupBy("host", "parent", "template").agg(
        F.count("bad").alias("labelled"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("n_bad"))
    pool = own.groupBy("host", "parent").agg(F.sum("labelled").alias("pool"), F.sum("n_bad").alias("pool_bad"))
    rate = F.try_divide("pool_bad", "pool")
    error = F.sqrt(F.try_divide(rate * (1 - rate), F.col("labelled")))
    merged = F.coalesce(F.abs(F.try_divide("n_bad", "labelled") - rate) <= alike * error, F.lit(False))
    known = F.when(merged, F.struct(F.col("pool").alias("n"), F.col("pool_bad").alias("bad"))).otherwise(
        F.struct(F.col("labelled").alias("n"), F.col("n_bad").alias("bad")))
    impurity = (F.col("known.bad") + prior) / (F.col("known.n") + 2 * prior)
    return (own.join(pool, ["host", "parent"]).withColumn("known", known)
            .select("host", "template", "parent", impurity.alias("bad_share"), (impurity > refuse).alias("refused")))


def filter_urls(pages: DataFrame, rules: dict[str, str], share: float = 0.05,
                least: int = 5, refuse: float = 0.7, prior: float = 1.0, alike: float = 2.0) -> DataFrame:
    """Allow or block every page address.

    Pages that fit one of ``rules`` get its verdict and serve as labelled examples; all
    others get the verdict of their path template.  Returns page_id, host, path, rule,
    verdict, template and bad_share (the template's smoothed share of bad pages).

    A null url, or one without ``://``, has an empty host and path.  Branches without
    labelled pages are allowed.  Repeated rows each get a row; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()],
                         F.lit(None).cast("string"))
    urls = path_templates(urls.withColumn("bad", verdict == "block"), share, least)
    judged = judge_templates(urls, refuse, prior, alike)
    return urls.join(judged, ["host", "template", "parent"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce(verdict, F.when(F.col("refused"), "block").otherwise("allow")).alias("verdict"),
        "template", "bad_share")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every page."""
    return filter_urls(spark.read.parquet(f"{root}/pages.parquet"), RULES)

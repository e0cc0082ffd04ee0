"""URL filtering by rules and by trust that spreads over links between hosts.

Rules decide the pages that they fit.  For the others, the host decides: trust
starts at hosts with allowed pages and follows links forwards, because a
trusted host vouches for what it links to; distrust starts at hosts with
blocked pages and follows links backwards, because linking to a blocked host
casts doubt on the one that links.  Both are personalised PageRank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.sources.sinks import materialize
from vetlake.sources.tables import read_table

POLICY = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
          ("block", "net/es/"), ("block", "net/fr/"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STEPS = 5                # propagation steps between two convergence checks


def host_of(url: Column) -> Column:
    """Host of an absolute URL, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path of an absolute URL, without query and fragment; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_fit(rules, host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda x: -len(x[1])):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts: (source, target), from the
    absolute and scheme-relative addresses in ``href`` attributes."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>/?#]+)"""), F.lit(1))
    return (pages.where("host <> ''").select(F.col("host").alias("source"), F.explode(F.array_distinct(links)).alias("link"))
            .select("source", host_of(F.concat(F.lit("x:"), F.regexp_replace("link", "^[^/]*", ""))).alias("target"))
            .where("target <> '' and source <> target").distinct())


def _spread(seeds: DataFrame, links: DataFrame, damping: float, tolerance: float, most_steps: int) -> DataFrame:
    """Personalised PageRank over ``links`` from ``seeds`` (host, start): host
    and score.  What reaches a host without links goes no further."""
    out = links.groupBy("source").agg(F.count("*").alias("degree"))
    weighted = materialize(links.join(out, "source").select("source", "target", (damping / F.col("degree")).alias("share")), "host-links")
    scores, done = seeds.select("host", ((1 - damping) * F.col("start")).alias("score")), 0
    if weighted.isEmpty():
        return scores
    start = materialize(scores, "seeds")
    scores = start
    while done < most_steps:
        before = scores
        for _ in range(STEPS):
            moved = scores.join(weighted, scores.host == weighted.source).select(F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"))
            scores = start.union(moved).groupBy("host").agg(F.sum("score").alias("score"))
        scores, done = materialize(scores, "scores"), done + STEPS
        change = (scores.union(before.select("host", -F.col("score"))).groupBy("host").agg(F.abs(F.sum("score")).alias("change"))
                  .agg(F.sum("change")).first()[0])
        if (change or 0) <= tolerance:
            break
    return scores


def filter_urls(pages: DataFrame, rules=POLICY, damping: float = 0.85, tolerance: float = 1e-4, most_steps: int = 50) -> DataFrame:
    """Judge every page by its URL.

    ``pages`` needs ``page_id``, ``url`` and ``html``; further columns are
    ignored.  ``rules`` is a short policy of (verdict, "domain/path start"); a
    rule fits the domain and its subdomains, and the longest one that fits
    wins.  A page that no rule fits is blocked if its host has more distrust
    than trust, and allowed otherwise, as are pages without a host.  A row that
    stands there twice is judged twice, alike.  Returns
    page_id, host, path, rule, verdict, trust and distrust.
    """
    html = F.col("html") if "html" in pages.columns else F.lit(None).cast("string")
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), html.alias("html"))
    pages = pages.withColumn("fit", _first_fit(rules, F.col("host"), F.col("path")))
    links = materialize(host_links(pages), "links")
    hosts = materialize(pages.where("host <> ''").groupBy("host").agg(
        F.count_if(F.col("fit.verdict") == "allow").alias("allowed"), F.count_if(F.col("fit.verdict") == "block").alias("blocked")), "hosts")

    def seeds(column):
        """The share of a host's ruled pages with this verdict."""
        return hosts.where(F.col(column) > 0).select("host", (F.col(column) / (F.col("allowed") + F.col("blocked"))).alias("start"))

    trust = _spread(seeds("allowed"), links, damping, tolerance, most_steps).withColumnRenamed("score", "trust")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"))
    distrust = _spread(seeds("blocked"), back, damping, tolerance, most_steps).withColumnRenamed("score", "distrust")
    scored = trust.join(distrust, "host", "full")
    none = F.lit(0.0)
    judged = pages.drop("html").join(scored, "host", "left").withColumns({"trust": F.coalesce("trust", none), "distrust": F.coalesce("distrust", none)})
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_host).alias("verdict"), "trust", "distrust")


def run_filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Judge the whole ``pages`` table by the default policy."""
    return filter_urls(read_table(spark, root, "pages"))

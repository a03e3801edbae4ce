"""Allowing or blocking urls by rules and, where no rule fits, by their host's standing in the link graph.

Trust starts at hosts most of whose urls the rules allow and flows along links; distrust starts at
hosts most of whose urls they block and flows back to those who link there. Both are personalised
PageRanks over the edges between hosts, computed together. A host is blocked if its distrust
outweighs its trust by far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import cut, read_table

#: (host, start of the path, verdict); a rule holds for the host and its subdomains.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Share of its standing that a host passes on.
PASSED_ON = 0.85
#: The scores have settled when a round changes them by less than this in sum and reaches no further host.
TOLERANCE = 0.001
#: A host is blocked if its distrust is this many times its trust.
BLOCK_RATIO = 2.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a url; both empty without "://"."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for domain, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts, by `host` and `html`, with the number of pages that hold them.

    A host also vouches for its direct subdomains, and they for it, if both have pages."""
    linked = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(r"""href=["']?(?:https?:)?//([^/?#"' >]+)"""), F.lit(1))))
    links = pages.select("host", linked.alias("to")).select("host", F.lower("to").alias("to")).groupBy("host", "to").agg(F.count("*").alias("n"))
    hosts = pages.groupBy("host").count().select("host")
    above = hosts.select("host", F.regexp_replace("host", r"^[^.]*\.", "").alias("to")).join(hosts.select(F.col("host").alias("to")), "to")
    family = above.select("host", "to").union(above.select("to", "host")).withColumn("n", F.lit(1).cast("long"))
    return links.union(family).where("host != to").groupBy("host", "to").agg(F.sum("n").alias("n"))


def host_standing(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of every host that any reaches, from seeds (host, trusted, distrusted)."""
    directed = edges.select(F.lit("trust").alias("kind"), "host", "to", "n").union(
        edges.select(F.lit("distrust"), "to", "host", "n"))
    share = directed.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    directed = cut(directed.join(share, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("all")).alias("share")))
    start = cut(seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trusted", F.lit("distrust"), "distrusted")).alias("kind", "seed")).where("seed > 0"))
    total = start.groupBy("kind").agg(F.sum("seed").alias("all"))
    start = cut(start.join(total, "kind").select("kind", "host", (F.col("seed") / F.col("all")).alias("score")))
    rank, settled = start, start.isEmpty()
    while not settled:
        moved = directed.join(rank, ["kind", "host"]).select("kind", F.col("to").alias("host"), (PASSED_ON * F.col("share") * F.col("score")).alias("score"))
        kept = start.select("kind", "host", ((1 - PASSED_ON) * F.col("score")).alias("score"))
        new = cut(moved.union(kept).groupBy("kind", "host").agg(F.sum("score").alias("score")))
        both = new.withColumn("n", F.lit(1)).union(rank.select("kind", "host", -F.col("score"), F.lit(-1)))
        change = both.groupBy("kind", "host").agg(F.abs(F.sum("score")).alias("score"), F.sum("n").alias("n"))
        settled = change.agg((F.sum("score") < TOLERANCE) & (F.max("n") <= 0)).first()[0]
        rank = new
    by_kind = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")]
    return rank.groupBy("host").agg(*by_kind)


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Judge every row of `pages` (page_id, url, html).

    Returns page_id, host, path, rule (or null), verdict, and the host's trust and distrust. Urls
    without a host, and hosts that neither trust nor distrust reaches, are allowed unless a rule fits.
    """
    rules = RULES if rules is None else rules
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = parted.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    # A rule about a part of a site says little about the rest, so a seed needs most of its urls ruled alike.
    ruled_so = {verdict: F.count_if(F.col("found.verdict") == verdict) for verdict in ("allow", "block")}
    seeds = ruled.groupBy("host").agg(*(F.when(2 * ruled_so[verdict] > F.count("*"), ruled_so[verdict]).otherwise(0).cast("double").alias(name)
                                        for verdict, name in (("allow", "trusted"), ("block", "distrusted"))))
    standing = host_standing(host_edges(parted.where("host != ''")), seeds.where("host != ''"))
    bad = F.col("distrust") > BLOCK_RATIO * F.col("trust")
    return ruled.drop("html").join(standing, "host", "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its host, path, the rule that fits and whether its url is allowed."""
    return judge(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))

"""URL filtering by rules and by trust that spreads over the link graph, in native columns.

Rules name a host and a path prefix.  They settle the pages they fit.  Hosts whose pages
the rules mostly allow or mostly block are seeds: trust flows from trusted hosts along their
links (personalised PageRank), distrust flows from blocked hosts backwards, to the hosts that
link to them.  A page without a rule is blocked when its host's distrust outweighs its trust.
"""

from __future__ import annotations

import string
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.text import stored
from vigil.operators.sizing import fits_broadcast

#: Hosts of absolute links in a page.
LINK_HOST = r"""(?i:href)\s*=\s*["']?(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
#: Spreading ends when a few steps reach no new host and add no more than this to all ranks together.
TOLERANCE = 1e-6
#: Steps between two writes to the checkpoint folder.
STEPS_PER_WRITE = 4
#: A host is blocked when its distrust exceeds this many times its trust.
DISTRUST_RATIO = 1.0


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, steps: int | None = None) -> DataFrame:
    """Personalised PageRank: ``host, rank`` from ``links (source, target)`` and ``seeds (host, weight)``.

    A walk follows links and returns to the seeds, in proportion to their weight, with
    probability ``1 - damping``; a walk at a host without links ends.  Without ``steps`` the ranks
    spread until they settle.
    """
    total = seeds.agg(F.sum("weight")).first()[0]
    seeds = stored(seeds.select("host", (F.col("weight") / F.lit(float(total or 1)) * (1 - damping)).alias("rank")), "seeds")
    if links.isEmpty() or not total:
        return seeds
    shares = stored(links.join(links.groupBy("source").agg(F.count("*").alias("n")), "source"), "shares")
    ranks, hosts, spent = seeds, 0, 0.0
    for step in count(1):
        passed = shares.join(ranks, shares["source"] == ranks["host"]).select(
            F.col("target").alias("host"), (F.col("rank") / F.col("n") * damping).alias("rank"))
        ranks = passed.union(seeds).groupBy("host").agg(F.sum("rank").alias("rank"))
        if step % STEPS_PER_WRITE == 0 or step == steps:
            ranks = stored(ranks, "ranks")
            before = hosts, spent
            hosts, spent = ranks.agg(F.count("*"), F.sum("rank")).first()
            if step == steps or (steps is None and hosts == before[0] and spent - before[1] <= TOLERANCE):
                return ranks


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rules``: the rules that fit a host or a domain above it, the longest first."""
    domains = hosts.select("host", F.explode(F.expr(
        r"transform(sequence(1, size(split(host, '\\.'))), i -> array_join(slice(split(host, '\\.'), i, 1000000), '.'))")).alias("domain"))
    rule = F.struct(F.length(F.concat("rule_host", "rule_path")).alias("size"), "rule_host", "rule_path", "verdict")
    return (domains.join(rules, F.col("domain") == F.col("rule_host")).groupBy("host")
            .agg(F.sort_array(F.collect_set(rule), asc=False).alias("rules")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", ratio: float = DISTRUST_RATIO) -> DataFrame:
    """One row per row of ``pages``: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` lists ``(verdict, host, path)``.  A rule fits its host and all hosts below it, when
    the path starts with the rule's; the longest one decides.  A null url, or one without
    ``://``, has an empty host and path; such pages share the empty host and no rule fits them.
    A null page has no links.  Repeated pages are judged alike, and links between the same
    two hosts count once.  An empty table gives an empty result.
    """
    spark = pages.sparkSession
    found = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce(F.col(html_col), F.lit("")), F.lit(LINK_HOST), F.lit(1)), lower_ascii))
    parsed = stored(pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                                 found.alias("links")), "urls")
    hosts = parsed.groupBy("host").agg(F.count("*").alias("n"))
    table = spark.createDataFrame([(v, h, p) for v, h, p in rules], "verdict string, rule_host string, rule_path string")
    settled = _attach(parsed.drop("links"), host_rules(hosts, table)).withColumn("rule", F.expr("get(filter(rules, r -> startswith(path, r.rule_path)), 0)"))
    settled = stored(settled.drop("rules"), "settled")

    shares = settled.groupBy("host").agg(*(F.avg((F.coalesce("rule.verdict", F.lit("")) == v).cast("int")).alias(v) for v in ("allow", "block")))
    links = stored(parsed.select(F.col("host").alias("source"), F.explode("links").alias("target")).where("source <> target").distinct(), "hostlinks")
    trust = spread(links, shares.where("allow > 0.5").select("host", F.lit(1.0).alias("weight")))
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"))
    distrust = spread(back, shares.where("block > 0.5").select("host", F.lit(1.0).alias("weight")))
    doubtful = (distrust.join(trust.withColumnRenamed("rank", "trust"), "host", "left")
                .where(F.col("rank") > ratio * F.coalesce("trust", F.lit(0.0))).select("host", F.lit("block").alias("doubt")))
    return _attach(settled, doubtful).select(
        id_col, "host", "path", F.concat("rule.rule_host", "rule.rule_path").alias("rule"),
        F.coalesce("rule.verdict", "doubt", F.lit("allow")).alias("verdict"))


def _attach(rows: DataFrame, by_host: DataFrame) -> DataFrame:
    """Left join on the host; the host table is written, counted and broadcast only when small."""
    by_host = stored(by_host, "hosts")
    return rows.join(F.broadcast(by_host) if fits_broadcast(by_host) else by_host, "host", "left")

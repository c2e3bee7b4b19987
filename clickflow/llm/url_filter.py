"""URL verdicts from filter rules, and for other hosts from trust that spreads over links.

Trust starts at hosts that a rule allows and follows links; distrust starts at blocked hosts and runs
against the links, since who links to a bad host is suspect.  Both are personalised PageRank.  A host
that no rule covers is blocked when it gathers more distrust than trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.components import stored

#: Verdict by rule; a rule is a host, for itself and its subdomains, and the start of a path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
DAMPING = 0.85
#: Ranks of a kind sum to one at most; they are settled once they change by less than this in all.
TOLERANCE = 1e-3
STORED_EVERY = 4
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with ``A-Z`` lowered, and the path after it; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _ADDRESS, i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        own, slash, start = rule.partition("/")
        fits.append(F.when(((host == own) | host.endswith("." + own)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts in ``html``: ``source`` and ``target``, each pair once."""
    links = F.regexp_extract_all("html", F.lit(r"(?i)href\s*=\s*[\"']?(https?://[^\"'\s>]+)"), 1)
    found = pages.select(host_and_path(F.col("url"))[0].alias("source"), F.explode(F.array_distinct(links)).alias("link"))
    return (found.select("source", host_and_path(F.col("link"))[0].alias("target"))
            .filter("source != target and source != '' and target != ''").distinct())


def spread_trust(seeds: DataFrame, links: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of all hosts that either reaches.

    ``seeds`` has ``kind`` (trust or distrust), ``host`` and ``weight``; the weights of a kind are scaled
    to a sum of one.  The rounds end when the ranks change by less than ``tolerance`` between two that
    are stored, so the longer the paths of links, the further trust goes.
    """
    along = links.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker"))
    against = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("taker"))
    edges = along.union(against)
    degree = edges.groupBy("kind", "giver").agg(F.count("*").alias("degree"))
    edges = stored(edges.join(degree, ["kind", "giver"]), "trust-edges")
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    seeds = stored(seeds.join(F.broadcast(total), "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("rank")),
                   "trust-seeds")
    ranks, start = seeds, seeds.withColumn("rank", F.col("rank") * (1 - damping))
    change = 1.0
    while change >= tolerance:
        before = ranks
        for _ in range(STORED_EVERY):
            given = (ranks.withColumnRenamed("host", "giver").join(edges, ["kind", "giver"])
                     .select("kind", F.col("taker").alias("host"), (F.col("rank") * damping / F.col("degree")).alias("rank")))
            ranks = given.union(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = stored(ranks, "trust-ranks")
        moved = ranks.union(before.withColumn("rank", -F.col("rank"))).groupBy("kind", "host").agg(F.abs(F.sum("rank")).alias("moved"))
        change = moved.agg(F.coalesce(F.sum("moved"), F.lit(0.0))).first()[0]
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Verdict on every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  The longest fitting rule decides; without one the
    host is blocked when its distrust exceeds its trust, and allowed otherwise, as are pages without a
    host.  A page without html has no links.  Repeated rows are all judged; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    judged = stored(pages.select("page_id", host.alias("host"), path.alias("path"))
                    .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)), "judged-pages")
    allowed = [rule for rule, verdict in rules.items() if verdict == "allow"]
    verdict = F.when(F.col("rule").isin(allowed), "allow").when(F.col("rule").isNotNull(), "block")
    kind = F.when(verdict == "allow", "trust").otherwise("distrust")
    seeds = (judged.filter("rule is not null and host != ''").groupBy(kind.alias("kind"), "host")
             .agg(F.count("*").cast("double").alias("weight")))
    # A host's number of pages says little about it: seeds count by its logarithm.
    trust = stored(spread_trust(seeds.withColumn("weight", F.log1p("weight")), host_links(pages)), "host-trust")
    amount = lambda c: F.coalesce(F.col(c), F.lit(0.0)).alias(c)
    by_method = F.when(F.coalesce(F.col("distrust") > F.col("trust"), F.lit(False)), "block").otherwise("allow")
    return judged.join(trust, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(verdict, by_method).alias("verdict"), amount("trust"), amount("distrust"))

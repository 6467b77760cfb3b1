"""Allow or block web pages: by rules where one fits, else by how their host is linked.

Hosts that the rules mostly block are seeds of distrust, hosts with allowed
pages and none blocked are seeds of trust.  Trust flows along links, distrust
against them (a host is suspect for linking to bad ones), both as personalised
PageRank.  Both also flow through the domains above a host, which stand for
all pages below them.  Each host is then judged by the two scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import durable


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
DAMPING = 0.85
STEPS = 12
# A host is blocked when distrust makes up more than this share of its two scores.
MAX_DISTRUST = 0.5
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def _host(url: Column) -> Column:
    name = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def _path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct, or NULL."""
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(F.lit(None).cast("struct<length:int,rule:string,verdict:string>"), *fits))


def _domains(hosts: DataFrame) -> DataFrame:
    """Every domain above ``hosts``, down from two labels, as a node named with a leading dot, with the pages below it.

    A host has a node of its own below its domain's: pages of example.com are
    not those of its subdomains.  Addresses and names too long for DNS have no
    domain.
    """
    named = hosts.where("instr(host, '.') > 0 and length(host) <= 253").where(~F.col("host").rlike(r"^[0-9.:]+$|^\["))
    labels = F.size(F.split("host", r"\."))
    above = F.transform(F.sequence(F.lit(2), labels), lambda k: F.concat(F.lit("."), F.call_function("substring_index", F.col("host"), F.lit("."), -k)))
    counts = ("pages", "blocked", "allowed")
    return named.select(F.explode(above).alias("host"), *counts).groupBy("host").agg(*[F.sum(c).alias(c) for c in counts])


def _tree(nodes: DataFrame) -> DataFrame:
    """Each node ``a`` with the domain ``b`` right above it; ``most`` tells whether a has most of b's pages."""
    rest = F.expr("substring(host, 1 + locate('.', substring(host, 2)))")
    up = F.when(F.col("host").startswith("."), rest).otherwise(F.concat(F.lit("."), F.col("host")))
    below = nodes.select(F.col("host").alias("a"), up.alias("b"), F.col("pages").alias("own"))
    return below.join(nodes.select(F.col("host").alias("b"), "pages"), "b").select("a", "b", (2 * F.col("own") > F.col("pages")).alias("most"))


def _spread(edges: DataFrame, seeds: DataFrame, steps: int, damping: float) -> DataFrame:
    """Personalised PageRank of ``seeds`` (``host``, ``seed``) along ``edges`` (``a`` to ``b``, ``share`` of a's links)."""
    ranks = seeds.withColumnRenamed("seed", "score")
    for step in range(1, steps + 1):
        passed = edges.join(ranks, edges["a"] == ranks["host"]).select(
            F.col("b").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        kept = seeds.select("host", (F.col("seed") * (1 - damping)).alias("score"))
        ranks = passed.union(kept).groupBy("host").agg(F.sum("score").alias("score"))
        if step % 4 == 0 or step == steps:
            ranks = durable(ranks, "ranks")
    return ranks


def _shared(edges: DataFrame) -> DataFrame:
    out = edges.groupBy("a").agg(F.sum("n").alias("all")).withColumnRenamed("a", "_a")
    return durable(edges.join(out, edges["a"] == out["_a"]).select("a", "b", (F.col("n") / F.col("all")).alias("share")), "links")


def judge_pages(pages: DataFrame, *, rules: Sequence[Rule] = RULES, max_distrust: float = MAX_DISTRUST) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and its host's ``distrust`` (0 to 1).

    The rule is the longest that fits, NULL if none does; its verdict holds.
    Any other page is blocked when distrust outweighs trust at its host.  The
    graph has an edge for each link to another host, and edges both ways
    between a host and its domain, and a domain and the one above it, with or
    without pages of their own.  Distrust climbs to a domain only from where
    most of its pages are, so one bad host does not condemn its neighbours.  A
    URL that is NULL or has no ``://`` has an empty host and path, and such a
    page is allowed, as is any page whose host no seed reaches.  A NULL page has no
    links; repeated rows are all returned.
    """
    read = pages.select("page_id", _host(F.col("url")).alias("host"), _path(F.col("url")).alias("path"),
                        F.regexp_extract_all("html", F.lit(_LINK)).alias("links"))
    ruled = durable(read.withColumn("fit", _fitting_rule(rules)), "judged")
    linked = ruled.where("host <> ''").select(F.col("host").alias("a"), F.explode("links").alias("b")).select("a", F.lower("b").alias("b"))
    links = durable(linked.where("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), "host-links")
    hosts = ruled.where("host <> ''").select("host", F.lit(1).alias("pages"), (F.col("fit.verdict") == "block").cast("int").alias("blocked"),
                                             (F.col("fit.verdict") == "allow").cast("int").alias("allowed"))
    hosts = hosts.union(links.select("b", F.lit(0), F.lit(0), F.lit(0))).groupBy("host").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("pages", "blocked", "allowed")])
    hosts = durable(hosts, "hosts")
    nodes = durable(hosts.union(_domains(hosts)), "hosts-and-domains")
    tree = durable(_tree(nodes), "domain-tree")
    up, down = tree.select("a", "b", F.lit(1).alias("n")), tree.select(F.col("b").alias("a"), F.col("a").alias("b"), F.lit(1).alias("n"))

    trusted = nodes.where("allowed > 0 and blocked = 0").select("host", F.lit(1.0).alias("seed"))
    suspect = nodes.where("2 * blocked > pages").select("host", F.lit(1.0).alias("seed"))
    trust = _spread(_shared(links.union(up).union(down)), trusted, STEPS, DAMPING).withColumnRenamed("score", "trust")
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"), "n")
    climbing = tree.where("most").select("a", "b", F.lit(1).alias("n"))
    distrust = _spread(_shared(turned.union(climbing).union(down)), suspect, STEPS, DAMPING).withColumnRenamed("score", "against")
    scores = durable(trust.join(distrust, "host", "full").select("host", (
        F.coalesce("against", F.lit(0.0)) / (F.coalesce("against", F.lit(0.0)) + F.coalesce("trust", F.lit(0.0)))).alias("distrust")),
        "host-scores")
    judged = ruled.join(scores, "host", "left").withColumn("distrust", F.coalesce("distrust", F.lit(0.0)))
    own = F.when(F.col("distrust") > max_distrust, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", own).alias("verdict"), "distrust")

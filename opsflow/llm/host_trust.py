"""URL filter: rules for hosts and paths, and trust that spreads over the links between hosts.

Pages that a rule allows make their host trusted, pages that a rule blocks make it distrusted. Trust flows along
links, from a host to those it links to (personalised PageRank); distrust flows against them, from a host to those
that link to it. A host divides its trust among the hosts it links to, but all that link to a blocked host are
distrusted, however many they are. Pages that no rule decides get the verdict of their host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """Verdict for the pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Host of a url, A-Z in lower case: from the first ``://`` to a slash, question mark, hash or the end."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, to a question mark, a hash or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none fits."""
    found = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, str(rule)).otherwise(found)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return found, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts in ``pages`` (host, html): src, dst and how many there are."""
    linked = pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("dst"))
    return (linked.withColumn("dst", F.translate("dst", UPPER, LOWER)).where("src != '' AND src != dst")
            .groupBy("src", "dst").agg(F.count("*").alias("links")))


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Scores of all hosts from ``seeds`` (host, trust, distrust) over ``links`` (src, dst, links).

    Returns host, trust and distrust. A round passes on the share ``damping`` of each score: trust to the hosts
    linked to, by number of links. Against the links, a host receives the mean distrust of the hosts it links to,
    weighted by number of links, and keeps its own where that is more. So distrust is never above the largest of the
    seeds. A host without links keeps its own scores. Rounds go on until no score changes by more than ``tolerance``;
    the change shrinks by ``damping`` each time, so their number does not depend on the number of hosts.
    """
    seeds = materialize(seeds, "host-seeds")
    links = materialize(links, "host-links")
    if links.isEmpty():
        return seeds
    out = links.groupBy(F.col("src")).agg(F.sum("links").alias("of_src"))
    flows = links.join(out, "src").withColumn("share", F.col("links") / F.col("of_src"))
    flows = materialize(
        flows.select(F.col("src").alias("giver"), F.col("dst").alias("host"), F.col("share").alias("trust_share"), F.lit(0.0).alias("distrust_share"))
        .unionByName(flows.select(
            F.col("dst").alias("giver"), F.col("src").alias("host"), F.lit(0.0).alias("trust_share"), F.col("share").alias("distrust_share"))),
        "host-flows")
    own = seeds.select("host", F.col("trust").alias("own_trust"), F.col("distrust").alias("own_distrust"))
    scores, change = seeds, 1.0
    while change > tolerance:
        given = (flows.join(scores.withColumnRenamed("host", "giver"), "giver").groupBy("host").agg(
            F.sum(F.col("trust") * F.col("trust_share")).alias("trust"),
            F.sum(F.col("distrust") * F.col("distrust_share")).alias("distrust")))
        none = F.lit(0.0)
        new = own.join(given, "host", "full").select(
            "host", (F.coalesce("own_trust", none) + damping * F.coalesce("trust", none)).alias("trust"),
            F.greatest(F.coalesce("own_distrust", none), damping * F.coalesce("distrust", none)).alias("distrust"))
        old = scores.select("host", F.col("trust").alias("old_trust"), F.col("distrust").alias("old_distrust"))
        moved = F.greatest(*(F.abs(F.col(c) - F.coalesce(f"old_{c}", F.lit(0.0))) for c in ("trust", "distrust")))
        new = materialize(new.join(old, "host", "left").withColumn("moved", moved), "host-scores")
        change = new.agg(F.max("moved")).first()[0] or 0.0
        scores = new.drop("moved", "old_trust", "old_distrust")
    return scores


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], threshold: float = 0.5) -> DataFrame:
    """A verdict for the url of every row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule (the longest that fits, else null) and verdict: the rule's, else ``block``
    where the host's distrust exceeds its trust by more than ``threshold``, else ``allow``. A host's own trust is
    the share of its pages that a rule allows, its distrust the share that one blocks.

    A null url, or one without ``://``, has an empty host and path and is allowed. A null html has no links.
    Repeated rows stay; other columns are ignored. Only host names, counts and scores are shuffled.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rule, ruled = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = placed.select("page_id", "host", "path", rule.alias("rule"), ruled.alias("ruled"))
    share = lambda verdict: F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0))
    seeds = judged.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = spread_trust(seeds, host_links(placed))
    blocked = scores.where(F.col("distrust") - F.col("trust") > threshold).select("host", F.lit("block").alias("spread"))
    return judged.join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "spread", F.lit("allow")).alias("verdict"))

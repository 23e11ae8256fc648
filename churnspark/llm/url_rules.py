"""Allowing and blocking web pages by their url, and hosts without a rule by the links between hosts.

A rule names a host and a path; it holds for that host, all its subdomains and every url whose path
begins with the rule's, and of several rules the longest decides.  For other urls the host decides.
Trust starts at hosts whose pages the rules mostly allow and follows links forward; distrust starts at
hosts whose pages they mostly block and follows links backward, to those that link there.  Both are
personalised PageRank over host pairs, added up before anything is shuffled, so a host with very many
pages is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.operators.ranks import broadcast_if_small
from churnspark.session import reliable_checkpoint
from churnspark.sources.tables import read_table

#: verdict, host and path of every rule
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]
FOLLOW = 0.85  # share of a host's score that its links carry on
LIMIT = 0.25  # distrust beyond trust from which a host is blocked; a blocked host without links has 1
STEPS = 5  # between two stored tables of scores
TOLERANCE = 1e-3  # change of all scores together, as a share of what the seeds hold, that ends the rounds
LINK = r"(?i)<a\s(?:[^>]*?\s)?href\s*=\s*[\"']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#\"'\s>]+)"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): the rules that hold for each host, longest first.

    ``rules`` has verdict, host and path.  The rules of one host and its parents are expected to fit
    into a row.  Of equal rules, ``allow`` counts.
    """
    names = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(
        F.slice(names, i, F.size(names)), "."))
    text = F.concat("of_host", "path")
    return (hosts.select("host", F.explode(parents).alias("parent"))
            .join(rules.select(F.col("host").alias("of_host"), "path", "verdict"), F.col("parent") == F.col("of_host"))
            .groupBy("host").agg(F.sort_array(F.collect_list(F.struct(
                (-F.length(text)).alias("order"), F.col("verdict"), F.col("path"), text.alias("rule")))).alias("rules")))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, n): how many pages of one host link to another.

    ``pages`` has host and html.  Links within a host don't count, nor do repeated ones of a page.
    """
    found = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)),
                                         lambda x: F.translate(x, _UPPER, _LOWER)))
    return (pages.where("host <> ''").select(F.col("host").alias("source"), F.explode(found).alias("target"))
            .where("source <> target").groupBy("source", "target").agg(F.count("*").alias("n")))


def spread(seeds: DataFrame, links: DataFrame, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, score): what every host has when each hands on ``follow`` of its score along its links.

    ``seeds`` has host and score, given anew in every round; ``links`` has source, target and n, and a
    host's links share by n.  A host without links hands on nothing.
    """
    total = links.groupBy("source").agg(F.sum("n").alias("all"))
    shares = reliable_checkpoint(links.join(total, "source").select("source", "target", (follow * F.col("n") / F.col("all")).alias("share")))
    seeds = reliable_checkpoint(seeds)
    given = seeds.agg(F.sum("score")).first()[0]
    if not given or shares.isEmpty():
        return seeds
    scores = seeds
    while True:
        before = scores
        for _ in range(STEPS):
            moved = scores.join(shares, F.col("host") == F.col("source")).select(
                F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"))
            scores = moved.union(seeds).groupBy("host").agg(F.sum("score").alias("score"))
        scores = reliable_checkpoint(scores)
        change = scores.union(before.select("host", -F.col("score"))).groupBy("host").agg(F.abs(F.sum("score")).alias("by"))
        if change.agg(F.sum("by")).first()[0] <= tolerance * given:
            return scores


def judge(pages: DataFrame, rules: DataFrame, limit: float = LIMIT) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page.

    ``pages`` has page_id, url and html, ``rules`` verdict, host and path.  ``rule`` is null where no
    rule holds; then the page is blocked if its host has ``limit`` more distrust than trust.  Null
    urls and those without ``://`` have an empty host and path and are allowed.  Repeated pages are
    each judged.
    """
    read = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    links = reliable_checkpoint(host_links(read))
    places = read.select("page_id", "host", "path")
    held = rules_of_hosts(places.select("host").distinct(), rules).withColumnRenamed("host", "of_host")
    longest = F.get(F.filter("rules", lambda x: F.startswith(F.col("path"), x["path"])), F.lit(0))
    ruled = places.join(broadcast_if_small(held), F.col("host") == F.col("of_host"), "left").select(
        "page_id", "host", "path", longest["rule"].alias("rule"), longest["verdict"].alias("ruling"))
    known = reliable_checkpoint(ruled.where("host <> ''").groupBy("host").agg(
        *((2 * F.count_if(F.col("ruling") == x) > F.count("*")).alias(x) for x in ("allow", "block"))))
    one = F.lit(1.0).alias("score")
    trust = spread(known.where("allow").select("host", one), links)
    distrust = spread(known.where("block").select("host", one), links.select(
        F.col("target").alias("source"), F.col("source").alias("target"), "n"))
    bad = (distrust.union(trust.select("host", -F.col("score"))).groupBy(F.col("host").alias("bad_host"))
           .agg(F.sum("score").alias("score")).where(F.col("score") >= limit).select("bad_host"))
    return ruled.join(broadcast_if_small(bad), F.col("host") == F.col("bad_host"), "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruling", F.when(F.col("bad_host").isNotNull(), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and the verdict for the url of every page."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge(read_table(spark, data_dir, "pages"), rules)

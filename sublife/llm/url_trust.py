"""Judging URLs by rules and by the links between their hosts.

Rules decide the URLs they fit.  For the others, trust flows from hosts with
allowed pages along links, and distrust flows from hosts with blocked pages
against them, to those who link there; both are personalised PageRanks.  A host
with clearly more distrust than trust is blocked.

One host may hold a large share of all pages or links.  Joins deal the rows of such
hosts out over many tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sublife.llm.storage import stored

DAMPING = 0.85
ROUNDS = 12
STORED_EVERY = 4
#: A host is blocked if its distrust exceeds its trust by this factor.
DISTRUST_FACTOR = 1.0
#: A key with more than one in so many rows is split, so at most so many keys are.
SPLIT_SHARE = 1000
_LINK = r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
_FORM = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, _FORM, 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _FORM, 2), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts, from the links of ``pages`` (url, html) that name a host."""
    found = pages.select(host(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("t"))
    return (found.select("source", _lower(F.col("t")).alias("target")).where("source <> '' and source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def busy_keys(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The keys of ``counts`` (keys, rows) with more than one in ``SPLIT_SHARE`` of all rows, and in how many parts to split each."""
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    busy = counts.where(F.col("rows") * SPLIT_SHARE > total)
    return stored(busy.select(*keys, F.ceil(F.col("rows") * SPLIT_SHARE / total).alias("parts")), "busy-keys")


def in_parts(rows: DataFrame, keys: list[str], busy: DataFrame, by: str) -> DataFrame:
    """``rows`` with the ``part`` that each belongs to: by the hash of ``by`` for busy keys, else 0."""
    parts = F.coalesce(F.col("parts"), F.lit(1))
    return rows.join(F.broadcast(busy), keys, "left").withColumn("part", F.pmod(F.xxhash64(by), parts)).drop("parts")


def for_parts(rows: DataFrame, keys: list[str], busy: DataFrame) -> DataFrame:
    """``rows``, unique by ``keys``, once for each ``part`` of their key."""
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("parts"), F.lit(1)) - 1)
    return rows.join(F.broadcast(busy), keys, "left").withColumn("part", F.explode(parts)).drop("parts")


def host_scores(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) from ``links`` and the ``seeds`` (host, trusted, distrusted)."""
    # Distrust runs on the reversed links, in the same join as trust.
    keys = ["source", "kind"]
    steps = stored(links.select("source", "target", "links", F.lit("trust").alias("kind")).union(
        links.select("target", "source", "links", F.lit("distrust"))), "host-links")
    out = stored(steps.groupBy(keys).agg(F.sum("links").alias("total"), F.count("*").alias("rows")), "host-totals")
    busy = busy_keys(out, keys)
    steps = stored(in_parts(steps, keys, busy, "target").join(for_parts(out, keys, busy), [*keys, "part"])
                   .select(*keys, "part", "target", (F.col("links") / F.col("total")).alias("share")), "host-steps")
    kinds = F.explode(F.expr("filter(array(if(trusted, 'trust', null), if(distrusted, 'distrust', null)), x -> x is not null)"))
    start = seeds.select(F.col("host").alias("source"), kinds.alias("kind"))
    counts = start.groupBy("kind").agg(F.count("*").alias("n"))
    start = stored(start.join(counts, "kind").select("source", "kind", (1 / F.col("n")).alias("seed")), "host-seeds")
    now = start.withColumnRenamed("seed", "value")
    for k in range(1, ROUNDS + 1):
        moved = for_parts(now, keys, busy).join(steps, [*keys, "part"]).select(
            F.col("target").alias("source"), "kind", (DAMPING * F.col("value") * F.col("share")).alias("value"))
        fresh = start.select("source", "kind", ((1 - DAMPING) * F.col("seed")).alias("value"))
        now = moved.union(fresh).groupBy("source", "kind").agg(F.sum("value").alias("value"))
        if k % STORED_EVERY == 0:
            now = stored(now, "host-scores")
    return now.groupBy(F.col("source").alias("host")).agg(*(
        F.sum(F.when(F.col("kind") == kind, F.col("value")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")))


def matching_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules) with the ``rules`` (host, path, verdict) of each host and the domains above it."""
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    listed = rules.select(F.col("host").alias("domain"), F.struct(
        (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
        F.concat("host", "path").alias("rule"), "path", "verdict").alias("r"))
    return (hosts.select("host", F.explode(above).alias("domain")).join(listed, "domain")
            .groupBy("host").agg(F.collect_set("r").alias("rules")))


def judged(pages: DataFrame, rules: DataFrame, more_links: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    Of the ``rules`` (host, path, verdict) that fit a URL's host or a domain
    above it and the start of its path, the longest decides; of equally long
    ones that with the longer host.  ``rule`` is null where none fits.  A null URL,
    or one without ``://``, has an empty host, which no link reaches: it is
    allowed unless a rule says otherwise.  A null html has no links.  Links that
    the pages do not hold, say from a crawl's link graph, can be given as
    ``more_links`` (source, target, links) between different hosts.
    """
    placed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    hosts = stored(placed.groupBy("host").agg(F.count("*").alias("rows")), "hosts")
    busy = busy_keys(hosts, ["host"])
    placed = in_parts(placed, ["host"], busy, "page_id")
    known = for_parts(matching_rules(hosts, rules), ["host"], busy)
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    ruled = stored(placed.join(known, ["host", "part"], "left").withColumn("best", F.array_max(fits))
                   .select("page_id", "host", "part", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("ruled")),
                   "ruled-pages")
    seeds = (ruled.where("ruled is not null").groupBy("host")
             .agg(F.bool_or(F.col("ruled") == "allow").alias("trusted"), F.bool_or(F.col("ruled") == "block").alias("distrusted")))
    links = host_links(pages)
    if more_links is not None:
        links = links.union(more_links.select(links.columns)).groupBy("source", "target").agg(F.sum("links").alias("links"))
    scores = host_scores(links, seeds)
    blocked = scores.select("host", (F.col("distrust") > DISTRUST_FACTOR * F.col("trust")).alias("doubtful"))
    return ruled.join(for_parts(blocked, ["host"], busy), ["host", "part"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("doubtful"), "block").otherwise("allow")).alias("verdict"))

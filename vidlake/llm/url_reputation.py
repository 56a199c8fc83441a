"""URL filter: explicit rules first, then the reputation of the page's host.

Labelled pages say how often a host's pages are bad.  Most hosts have few of them, so
a host's rate is shrunk towards that of its registered domain, the domain's towards
that of its suffix, and the suffix's towards the overall rate.  How strongly is learned
at each level from how much its rates differ (beta-binomial moments).  A host is blocked
only when the lower bound of its posterior says that most of its pages are bad.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.llm.lookup import look_up
from vidlake.session import stored

BLOCKED_SHARE = 0.5
CONFIDENCE = 1.645  # standard deviations: 95 %, one-sided
# Suffixes of two labels under which domains are registered; others are taken to have one label.
SHARED_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp",
                   "or.jp", "co.kr", "com.br", "com.cn", "com.tw", "com.mx", "com.ar", "com.tr", "co.in", "co.za")


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """Text from behind the host up to ``?``, ``#`` or the end; empty if there is none."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    place = F.instr(url, "://")
    return F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise(F.lit(""))


def rule_for(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest fitting rule as struct (rule, verdict), or null; for lists of up to a few hundred rules."""
    chosen = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)), reverse=True):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = chosen.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
    return chosen


def _with_domain(hosts: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and its ``suffix``; a port is no part of them, an IP address is its own domain."""
    name = F.regexp_replace("host", r":\d*$", "")
    labels = F.split(name, r"\.")
    size = F.when(F.substring_index(name, ".", -2).isin(*SHARED_SUFFIXES), 2).otherwise(1)
    is_address = name.rlike(r"^[\d.]+$|^\[")
    suffix = F.when(is_address, F.lit("")).otherwise(F.array_join(F.slice(labels, -F.least(size, F.size(labels)), size), "."))
    wide = F.least(size + 1, F.size(labels))
    domain = F.when(is_address, name).otherwise(F.array_join(F.slice(labels, -wide, wide), "."))
    return hosts.withColumns({"domain": domain, "suffix": suffix})


def _strength(groups: DataFrame) -> float:
    """How many labelled pages the prior ``mean`` of ``groups`` (n, bad, mean) is worth.

    The excess of squared errors over binomial noise gives the correlation within groups.
    Without two labelled groups nothing says that groups are alike, and the prior counts for next to nothing.
    """
    noise = F.col("mean") * (1 - F.col("mean"))
    excess = F.pow(F.col("bad") - F.col("n") * F.col("mean"), 2) - F.col("n") * noise
    found = groups.agg(F.sum(excess).alias("excess"), F.sum(F.col("n") * (F.col("n") - 1) * noise).alias("pairs"),
                       F.count_if(F.col("n") > 0).alias("labelled")).first()
    correlation = found.excess / found.pairs if found.pairs and found.labelled > 1 else 1.0
    correlation = min(max(correlation, 0.001), 0.999)
    return (1 - correlation) / correlation


def host_reputations(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per host of ``pages`` (host): pages, labelled, bad_rate and bad_at_least, its lower bound.

    ``outcomes`` (host, n, bad) counts labelled and bad pages, in any number of rows per host.
    """
    seen = pages.groupBy("host").agg(F.count("*").alias("pages"))
    known = outcomes.groupBy("host").agg(F.sum("n").cast("double").alias("n"), F.sum("bad").cast("double").alias("bad"))
    hosts = _with_domain(seen.join(known, "host", "left").fillna(0.0, ["n", "bad"]))
    hosts = stored(hosts, "host-outcomes")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total.bad or 0.0) + 0.5) / ((total.n or 0.0) + 1)

    groups = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("members"))
    domains = stored(groups, "domain-outcomes")
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("members"))
    suffixes = stored(_shrunk(suffixes.withColumn("mean", F.lit(overall)), "suffix"), "suffix-rates")
    domains = look_up(domains.drop("members"), suffixes, ["suffix"], "members", F.col("domain"))
    members = hosts.groupBy("domain").agg(F.count("*").alias("members"))
    domains = stored(_shrunk(domains.drop("members").join(members, "domain"), "domain"), "domain-rates")
    hosts = stored(look_up(hosts, domains, ["domain"], "members", F.col("host")), "host-priors")

    strength = _strength(hosts)
    weight = F.col("n") + strength
    rate = (F.col("bad") + strength * F.col("mean")) / weight
    deviation = F.sqrt(rate * (1 - rate) / (weight + 1))
    return hosts.select("host", "pages", F.col("n").cast("long").alias("labelled"), rate.alias("bad_rate"),
                        F.greatest(rate - CONFIDENCE * deviation, F.lit(0.0)).alias("bad_at_least"))


def _shrunk(groups: DataFrame, key: str) -> DataFrame:
    """Each group's posterior mean as ``mean``: the prior for its members."""
    strength = _strength(groups)
    return groups.select(key, "members", ((F.col("bad") + strength * F.col("mean")) / (F.col("n") + strength)).alias("mean"))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], outcomes: DataFrame, blocked_share: float = BLOCKED_SHARE) -> DataFrame:
    """Return page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url), and its host's bad_rate and bad_at_least.

    A page that a rule fits gets the rule's verdict; any other is blocked if more than
    ``blocked_share`` of its host's pages are bad, even by the lower bound.  Null URLs and those without ``://``
    have an empty host, which is judged like any other.  Repeated rows are each returned.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hosts = stored(host_reputations(split, outcomes), "host-reputations")
    judged = look_up(split, hosts, ["host"], "pages", F.struct("page_id", "path"))
    fitting = rule_for(F.col("host"), F.col("path"), rules)
    verdict = F.when(F.col("bad_at_least") > blocked_share, "block").otherwise("allow")
    return judged.withColumn("_fits", fitting).select(
        "page_id", "host", "path", F.col("_fits.rule").alias("rule"), F.coalesce("_fits.verdict", verdict).alias("verdict"), "bad_rate", "bad_at_least")

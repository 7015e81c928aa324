"""URL filters: explicit host and path rules, then the reputation of the host.

Reputation is an empirical-Bayes estimate of the share of bad pages.  Labelled
outcomes are counted by host; hosts with few of them borrow from their
registered domain, domains from their suffix and suffixes from the whole
table, through beta-binomial priors whose strength is fitted to how much the
rates of each level differ.  A page is blocked when even a cautious bound of
its host's posterior is above the tolerated share.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp",
                      "or.jp", "ne.jp", "com.br", "com.cn", "com.tr", "com.mx", "co.in", "co.kr", "co.za")

_URL = r"^[\s\S]*?://([^/?#]*)([^?#]*)"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty for a null or an address without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _URL, i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase),
                              "path": part(2)})


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits ``host`` and ``path``, else null.

    A rule is written as a host and a path, such as ``example.com/en/``, and
    fits the host with all its subdomains where the path begins with the
    rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted((rule for rule, _ in rules), key=len):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith("." + host)
        found = F.when(fits & F.col("path").startswith(slash + path), rule).otherwise(found)
    return found


def _level_names(host: Column) -> dict[str, Column]:
    labels = F.split(F.regexp_replace(host, r"\.$", ""), r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    long = last(2).isin(*TWO_LABEL_SUFFIXES)
    return {"domain": F.when(long, last(3)).otherwise(last(2)), "suffix": F.when(long, last(2)).otherwise(last(1))}


def host_reputation(pages: DataFrame, outcomes: DataFrame, caution: float = 1.64,
                    page_id: str = "page_id") -> DataFrame:
    """For each host its ``bad_share`` (posterior mean) and ``bad_share_bound`` (a lower bound of it).

    ``pages`` has ``host``; ``outcomes`` has the page id and ``bad`` (0, 1 or
    null for unknown).  ``caution`` is the number of posterior standard
    deviations that the bound lies below the mean.
    """
    known = outcomes.filter(F.col("bad").isNotNull()).select(page_id, F.col("bad").cast("double").alias("bad"))
    hosts = (pages.select(page_id, "host").join(known, page_id, "left")
             .groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"))
             .withColumns(_level_names(F.col("host"))))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    whole = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    share = (whole[1] + 1) / (whole[0] + 2) if whole[0] else 0.5
    of_suffix = _posterior(suffixes, F.lit(share), _prior_strength(suffixes, share))
    domains = domains.join(of_suffix.select("suffix", F.col("mean").alias("prior")), "suffix")
    of_domain = _posterior(domains, F.col("prior"), _prior_strength(domains, share))
    hosts = hosts.join(of_domain.select("domain", F.col("mean").alias("prior")), "domain")
    of_host = _posterior(hosts, F.col("prior"), _prior_strength(hosts, share))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return of_host.select("host", F.col("n").alias("outcomes"), F.col("mean").alias("bad_share"),
                          F.greatest(F.lit(0.0), F.col("mean") - caution * spread).alias("bad_share_bound"))


def _prior_strength(level: DataFrame, share: float) -> float:
    """How many outcomes the prior of a level is worth, by the method of moments.

    The less the rates within a level differ beyond chance, the stronger the prior.
    """
    rate = F.col("bad") / F.col("n")
    got = level.filter("n > 0").agg(F.sum("n"), F.sum(F.col("n") * (rate - share) ** 2), F.count(F.lit(1))).first()
    if not got[0]:
        return 1.0
    chance = share * (1 - share)
    beyond = (got[1] - got[2] * chance) / got[0]  # variance of the true rates
    return min(1000.0, max(1.0, chance / beyond - 1)) if beyond > 0 else 1000.0


def _posterior(level: DataFrame, prior: Column, strength: float) -> DataFrame:
    return level.withColumn("weight", F.col("n") + strength).withColumn(
        "mean", (F.col("bad") + strength * prior) / F.col("weight"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]], tolerated: float = 0.25,
                page_id: str = "page_id", url: str = "url") -> DataFrame:
    """A ``verdict`` (allow or block) for every row of ``pages``.

    ``rules`` are pairs of a rule and its verdict; the longest that fits
    decides, and where none fits the host's reputation does.  Pages without a
    host share one reputation, that of the empty host.  Returns the page id,
    host, path, rule, verdict and the reputation figures; the outcomes of a
    page that is listed twice count twice.
    """
    judged = with_host_and_path(pages.select(page_id, url), url).withColumn("rule", matching_rule(rules))
    reputation = host_reputation(judged, outcomes, page_id=page_id)
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules], F.lit(None))
    by_host = F.when(F.col("bad_share_bound") > tolerated, "block").otherwise("allow")
    return judged.join(reputation, "host", "left").select(
        page_id, "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"),
        "outcomes", "bad_share", "bad_share_bound")

"""URL filtering by host reputation learned from labelled pages.

The share of bad pages of a host is estimated by empirical Bayes: a beta prior
centred on the rate of its registered domain, whose own prior is centred on
that of its public suffix, and that on the overall rate. How strongly each
level is drawn to the one above follows from how much the rates vary. A host
is blocked only when even the lower bound of its bad share is too high, so
hosts with few labelled pages get the benefit of the doubt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MOST_BAD = 0.5
BOUND_SDS = 1.645

# Second-level labels under which country registries register names.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "or", "org")


@dataclass(frozen=True)
class Rule:
    """An override: ``target`` is a host, with its subdomains, and the start of a path, as in ``example.org/private/``."""

    target: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a url; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """(target, verdict) of the longest rule that fits, else nulls. Rules are few: the overrides that people keep by hand."""
    cases: list[tuple[Column, Rule]] = []
    for rule in sorted(rules, key=lambda r: (-len(r.target), r.target)):
        of, slash, start = rule.target.partition("/")
        cases.append((((host == of) | host.endswith("." + of)) & path.startswith(slash + start), rule))
    target, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for fits, rule in reversed(cases):
        target, verdict = F.when(fits, rule.target).otherwise(target), F.when(fits, rule.verdict).otherwise(verdict)
    return target, verdict


def _strength(level: DataFrame, prior: str) -> DataFrame:
    """One row with k, the prior's weight in pages, by the method of moments over groups with n pages of which bad are bad."""
    p = F.col(prior)
    sums = level.where("n > 0").agg(
        F.sum(F.col("n") * (F.col("bad") / F.col("n") - p) ** 2).alias("spread"),
        F.sum(p * (1 - p)).alias("within"),
        F.sum((F.col("n") - 1) * p * (1 - p)).alias("pairs"),
    )
    # Pages of one group are alike with a correlation of 1 / (k + 1), which only groups of several pages show.
    between = F.try_divide(F.col("spread") - F.col("within"), F.col("pairs"))
    k = F.when(between > 0, 1 / between - 1).when(between <= 0, 1e6)
    return sums.select(F.coalesce(F.greatest(F.lit(1.0), F.least(k, F.lit(1e6))), F.lit(1.0)).alias("k"))


def host_reputation(pages: DataFrame) -> DataFrame:
    """Bad share of every host of ``pages`` (host, bad: true, false or null where unlabelled).

    Returns host, n_labelled, bad_share (posterior mean) and low, high: the
    posterior bounds. Without any label the prior is an even 0.5 with the weight
    of one page.
    """
    labels = F.split("host", r"\.")
    long = F.try_element_at(labels, F.lit(-2)).isin(*SECOND_LEVEL) & (F.length(F.element_at(labels, -1)) == 2) & (F.size(labels) > 2)
    suffix_labels = F.when(long, 2).otherwise(1)
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
    hosts = hosts.select(
        "*",
        F.array_join(F.slice(labels, F.greatest(-F.size(labels), -suffix_labels), suffix_labels), ".").alias("suffix"),
        F.array_join(F.slice(labels, F.greatest(-F.size(labels), -suffix_labels - 1), suffix_labels + 1), ".").alias("domain"),
    )
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = suffixes.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("n"), F.lit(0)) + 1)).alias("prior"))

    def shrunk(level: DataFrame, key: str) -> DataFrame:
        drawn = level.crossJoin(F.broadcast(_strength(level, "prior")))
        return drawn.select(key, ((F.col("bad") + F.col("k") * F.col("prior")) / (F.col("n") + F.col("k"))).alias("prior"))

    suffixes = shrunk(suffixes.crossJoin(F.broadcast(overall)), "suffix")
    domains = shrunk(domains.join(suffixes, "suffix"), "domain")
    hosts = hosts.join(domains, "domain")
    a = F.col("bad") + F.col("k") * F.col("prior")
    b = F.col("n") - F.col("bad") + F.col("k") * (1 - F.col("prior"))
    hosts = hosts.crossJoin(F.broadcast(_strength(hosts, "prior"))).select("host", F.col("n").alias("n_labelled"), a.alias("a"), b.alias("b"))
    mean = F.col("a") / (F.col("a") + F.col("b"))
    width = BOUND_SDS * F.sqrt(mean * (1 - mean) / (F.col("a") + F.col("b") + 1))
    return hosts.select("host", "n_labelled", mean.alias("bad_share"), F.greatest(mean - width, F.lit(0.0)).alias("low"), F.least(mean + width, F.lit(1.0)).alias("high"))


def judge_urls(pages: DataFrame, rules: list[Rule], most_bad: float = MOST_BAD) -> DataFrame:
    """A verdict on each page of ``pages`` (page_id, url, bad: outcome of a labelled page or null).

    Returns page_id, host, path, rule (the longest override that fits, or null),
    verdict (``allow`` or ``block``: the rule's, else ``block`` when the lower
    bound of the host's bad share is over ``most_bad``) and bad_share. Urls that
    are null or have no ``://`` share the empty host. Repeated rows are all
    judged; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("bad").cast("boolean").alias("bad"))
    judged = pages.join(host_reputation(pages), "host", "left")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("low") > most_bad, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "bad_share")

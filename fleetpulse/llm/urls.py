"""Allowing or blocking pages by url: explicit rules first, then the reputation of the host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, saved

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
#: Second labels that registries of countries sell names under, as in example.co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty if there is no `://`."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule for the host or a domain above it whose path the url's path starts with, else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def domains(host: Column) -> tuple[Column, Column]:
    """(registered domain, suffix) of a host, such as (example.co.uk, co.uk). Both are the host where it is that short."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    country = (n > 2) & (F.length(F.get(labels, n - 1)) == 2) & F.get(labels, n - 2).isin(*SHARED_LABELS)
    taken = F.when(country, 2).otherwise(1)
    return last_labels(labels, taken + 1), last_labels(labels, taken)


def last_labels(labels: Column, k: Column) -> Column:
    return F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - k + 1, F.lit(1)), k))


def prior_weight(groups: DataFrame) -> float:
    """How many pages the prior counts for: the moment estimate of a beta-binomial, from 1 to 1000.

    `groups` has n labelled pages, `good` ones among them, and the `prior` rate. If the groups scatter around their
    priors no more than chance explains, the prior weighs much; if each goes its own way, it weighs little.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    seen, chance, room = groups.agg(F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2)),
                                    F.sum(F.col("n") * spread), F.sum(F.col("n") * (F.col("n") - 1) * spread)).first()
    correlation = (seen - chance) / room if room else 0.5
    return min(max(1 / max(correlation, 1e-3) - 1, 1.0), 1000.0)


def with_rate(groups: DataFrame) -> DataFrame:
    """Adds `weight`, that of the prior, and `rate`, the posterior mean share of good pages."""
    weight = prior_weight(groups)
    return (groups.withColumn("weight", F.lit(weight))
            .withColumn("rate", (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)))


def host_verdicts(pages: DataFrame, sure: float = 1.645) -> DataFrame:
    """host and verdict of every host in `pages`, which has host and good: 1 or 0 for a labelled page, else null.

    The share of good pages is drawn from the whole crawl to the suffix, from there to the registered domain and on to the
    host, so a host without labels is judged by its relatives. A host is blocked if the share is below one half even at
    the upper bound of its posterior, `sure` standard deviations above the mean.
    """
    domain, suffix = domains(F.col("host"))
    hosts = saved(pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
                  .withColumns({"domain": domain, "suffix": suffix}), "hosts")
    n, good = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    counts = (F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = with_rate(hosts.groupBy("suffix").agg(*counts).withColumn("prior", F.lit((good + 1) / (n + 2))))
    parents = suffixes.select("suffix", F.col("rate").alias("prior"))
    names = with_rate(hosts.groupBy("suffix", "domain").agg(*counts).join(parents, "suffix"))
    parents = names.select("suffix", "domain", F.col("rate").alias("prior"))
    judged = with_rate(hosts.join(parents, ["suffix", "domain"]))
    upper = F.col("rate") + sure * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + F.col("weight") + 1))
    return judged.select("host", F.when(upper < 0.5, "block").otherwise("allow").alias("verdict"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every page; the html and other columns are never read.

    The pages that a rule decides are the labelled outcomes from which the hosts of the others get their reputation. A
    null url, or one without `://`, has an empty host, which is judged like any other.
    """
    verdict = F.create_map(*[F.lit(x) for rule in rules for x in rule])
    parsed = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("given", verdict[F.col("rule")]))
    hosts = saved(host_verdicts(parsed.select("host", (F.col("given") == "allow").cast("int").alias("good"))), "host-verdicts")
    return (parsed.join(hosts, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("given", "verdict").alias("verdict")))


def url_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which crawled pages to keep by their url."""
    return filter_urls(read_table(spark, base_dir, "pages"))

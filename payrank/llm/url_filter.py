"""URL filtering by host reputation.

Explicit host and path rules come first.  Every other URL is judged by the reputation
of its host: the share of junk pages, shrunk by beta-binomial priors fitted from the
data, from the whole web to the suffix, to the registered domain, to the host.  A host
is blocked once the lower bound of its posterior junk share passes a threshold, so a
host with few pages needs its domain's record against it too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.llm.stored import stored
from payrank.session import ship_package

UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
INLINE_TAG = re.compile(r"</?(?:a|b|em|i|span|strong|u)\b[^>]*(?:>|\Z)", re.IGNORECASE)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*(?:>|\Z)")
#: Signs that stand between words in tables, markup and shouting, but seldom in prose.
MARK = re.compile(r"[#*$%&|!]")


#: A public suffix: under a country's code, a general second level belongs to it, as in co.uk.
SUFFIX = r"(?:(?:ac|co|com|edu|gob|gov|gouv|mil|ne|net|or|org)\.[a-z]{2}|[^.]*)$"


class UrlRule(NamedTuple):
    """Allow or block one host and its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty for null or odd URLs."""
    rest = F.when(F.col("url").contains("://"), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (pages.withColumn("rest", rest)
            .withColumn("host", F.translate(F.regexp_extract("rest", r"^([^/?#]*)", 1), upper, lower))
            .withColumn("path", F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1)).drop("rest"))


def rule_for(rules: Sequence[UrlRule]) -> Column:
    """Struct (rule, verdict) of the longest fitting rule; null where none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def visible_text(page: str) -> str:
    """Text of an HTML page with its title, without comments, scripts, styles and tags."""
    return unescape(TAG.sub("\n", INLINE_TAG.sub("", UNSEEN.sub("\n", page))))


def junk_page(page: str | None) -> int | None:
    """Whether a page has more than one mark for two words; null where it shows no text."""
    text = visible_text(page or "")
    words = len(text.split())
    return int(len(MARK.findall(text)) / words > 0.5) if words else None


def with_outcomes(pages: DataFrame) -> DataFrame:
    """page_id, url and junk (0, 1 or null) for each row of pages(page_id, url, html)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            junk = pa.array([junk_page(page) for page in batch["html"].to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], junk], ["page_id", "url", "junk"])

    ship_package(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    return pages.mapInArrow(work, "page_id long, url string, junk int")


def with_domain(hosts: DataFrame) -> DataFrame:
    """Add domain, the part of a host that one owner registers, and its suffix.

    Ports, user names and closing dots don't count.  An IP address is a domain of its own.
    """
    name = F.regexp_replace("host", r"^.*@|:[0-9]*$|\.+$|\.+(?=:[0-9]*$)", "")
    address = name.rlike(r"^[0-9.]+$|^\[")
    return hosts.withColumn("domain", F.when(address, name).otherwise(F.regexp_extract(name, r"(?:[^.]+\.)?" + SUFFIX, 0))) \
        .withColumn("suffix", F.when(address, name).otherwise(F.regexp_extract(name, r"(?:^|\.)(" + SUFFIX + ")", 1)))


def host_reputations(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """Posterior junk share per host from outcomes(host, junk 0/1 or null).

    Returns host, n_pages, n_junk, junk_share and junk_bound (the lower bound, z
    standard deviations below the posterior mean).  Each level's prior has the mean of
    the level above and the strength that fits the spread between its members (method
    of moments).  Unlabelled pages count for nothing: such hosts keep their prior.
    """
    hosts = outcomes.groupBy("host").agg(F.count("junk").alias("n"), F.coalesce(F.sum("junk"), F.lit(0)).alias("k"))
    hosts = stored(with_domain(hosts), "hosts")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))

    web = suffixes.agg(((F.coalesce(F.sum("k"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("mean")).first()
    prior = (F.col("share").alias("mean"), F.col("variance").alias("doubt"))
    suffixes = _shrunk(suffixes.withColumns({"mean": F.lit(web["mean"]), "doubt": F.lit(0.0)})).select("suffix", *prior)
    domains = _shrunk(domains.join(suffixes, "suffix")).select("domain", *prior)
    hosts = _shrunk(hosts.join(domains, "domain"))
    return hosts.select("host", F.col("n").alias("n_pages"), F.col("k").alias("n_junk"),
                        F.col("share").alias("junk_share"), (F.col("share") - z * F.sqrt("variance")).alias("junk_bound"))


def _shrunk(members: DataFrame) -> DataFrame:
    """Posterior share and variance of members(n, k, mean, doubt) under one prior strength for the level.

    A member is as doubtful as its own few pages make it, plus the doubt about its prior's
    mean as far as it leans on that: a new domain isn't judged by its suffix alone.
    """
    n, k, mean = F.col("n"), F.col("k"), F.col("mean")
    # E[(k - n m)^2] = m (1 - m) n (1 + (n - 1) rho), with rho = 1 / (strength + 1)
    excess = F.sum(F.pow(k - n * mean, 2) - n * mean * (1 - mean))
    scale = F.sum(mean * (1 - mean) * n * (n - 1))
    rho = F.least(F.lit(0.5), F.greatest(F.lit(0.001), F.coalesce(F.try_divide(excess, scale), F.lit(0.001))))
    strength = F.lit(members.agg((1 / rho - 1).alias("strength")).first()["strength"])
    share, leaning = F.col("share"), strength / (n + strength)
    return members.withColumn("share", (k + strength * mean) / (n + strength)).withColumn(
        "variance", share * (1 - share) / (n + strength + 1) + leaning * leaning * F.col("doubt"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, max_junk: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict and junk_bound for pages(page_id, url, junk).

    One row per row of pages.  Null URLs and those without "://" have an empty host,
    whose pages share one reputation.  An empty table gives no rows.
    """
    parts = stored(with_host_and_path(pages.select("page_id", "url", "junk")).drop("url"), "url-parts")
    reputations = host_reputations(parts)
    by_record = F.when(F.col("junk_bound") > max_junk, "block").otherwise("allow")
    return parts.join(reputations, "host", "left").withColumn("by_rule", rule_for(rules)).select(
        "page_id", "host", "path", "by_rule.rule",
        F.coalesce("by_rule.verdict", by_record).alias("verdict"), "junk_share", "junk_bound")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the URLs of all stored pages, whose outcomes come from their visible text."""
    return judge_urls(with_outcomes(spark.read.parquet(f"{tables}/pages.parquet")))

"""URL filters: host rules, and a list of single addresses.

Addresses are compared in a canonical form. A blocked Bloom filter of the
listed ones decides for most pages that they aren't listed; only the others
take part in an exact join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entiloom.llm.bloom import with_possible
from entiloom.sources.tables import read_table

#: Host and path, and what becomes of addresses below them.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that say how a reader came, not what the page shows.
TRACKING = r"(?<=[?&])(utm_[^=&]*|ref)(=[^&]*)?(&|$)"


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null or without one."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """The address without scheme, ``www.``, standard port, last slash, fragment and tracking parameters.

    Null if there is no host.
    """
    query = F.regexp_extract(after_scheme(url), r"^[^?#]*(\?[^#]*)", 1)
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/$", ""), F.regexp_replace(
        F.regexp_replace(query, TRACKING, ""), "[?&]$", "")))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]], give: int) -> Column:
    """The longest rule that fits (``give`` = 0) or its verdict (1); null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0])):
        of, slash, below = rule[0].partition("/")
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(slash + below)
        out = F.when(fits, F.lit(rule[give])).otherwise(out)
    return out


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` of every page.

    ``listed`` has addresses to block in a column ``url``; repeated ones and
    nulls do no harm. The longest rule that fits decides; without one, listed
    addresses are blocked and others allowed. An address without ``://`` has an
    empty host and path, fits no rule and is never listed.
    """
    url = F.col("url")
    addresses = listed.select(canonical(url).alias("_address")).where("_address IS NOT NULL").distinct()
    read = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), canonical(url).alias("_address"))
    flagged = with_possible(read, "_address", addresses, "_possible")
    exact = flagged.where("_possible").join(addresses.withColumn("listed", F.lit(True)), "_address", "left")
    every = exact.unionByName(flagged.where("NOT _possible").withColumn("listed", F.lit(False)))
    is_listed = F.coalesce("listed", F.lit(False))
    return every.select(
        "page_id", "host", "path", rule_for(F.col("host"), F.col("path"), rules, 0).alias("rule"),
        F.coalesce(rule_for(F.col("host"), F.col("path"), rules, 1), F.when(is_listed, "block").otherwise("allow")).alias("verdict"),
        is_listed.alias("listed"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages may be used, by their address.

    Listed are the addresses that the crawl also reached through a referral
    link (``ref=``), in whatever form they were crawled.
    """
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, pages.where(F.col("url").rlike("[?&]ref=")).select("url"))

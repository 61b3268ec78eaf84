"""URL filters: stated rules, and association rules mined from their verdicts.

Rules for hosts and paths judge the urls they fit. From those labelled urls,
FP-growth mines combinations of url tokens that go with a verdict. The ones
with enough support and confidence judge the other urls; an inverted index
from tokens to rules finds which of them match.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

#: Share of the labelled urls that have a mined rule's tokens and verdict, at least.
MIN_SUPPORT = 0.01
#: Share of the urls with a mined rule's tokens that have its verdict, at least.
MIN_CONFIDENCE = 0.8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """A verdict on all urls of a host and its subdomains whose path begins so."""

    verdict: str
    host: str
    path: str


#: The rules that the query applies.
SITE_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ? or #, A-Z in lower case; empty without."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_fitting(rules: list[UrlRule], value: str) -> Column:
    """``rule`` or ``verdict`` of the longest rule that fits; null if none does."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        host, path = F.col("host"), F.col("path")
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found.append(F.when(fits, F.lit(rule.verdict if value == "verdict" else rule.host + rule.path)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def url_tokens() -> Column:
    """Distinct tokens of a url: each label of its host with its place from the
    end, and the first folder of its path."""
    labels = F.reverse(F.split("host", r"\."))
    hosts = F.transform(labels, lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), x))
    folder = F.concat(F.lit("folder:"), F.regexp_extract("path", r"^/([^/]*)/", 1))
    return F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.concat(hosts, F.array(folder)))
    )


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules from ``tokens`` to ``verdict``: antecedent, verdict, confidence, support.

    How many there can be depends on ``min_support`` and the tokens of a url,
    not on the number of urls.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    to = F.col("consequent")[0]
    return (
        model.associationRules.where(to.startswith("verdict:"))
        .where(~F.exists("antecedent", lambda x: x.startswith("verdict:")))
        .select(F.array_sort("antecedent").alias("antecedent"), F.substring_index(to, ":", -1).alias("verdict"), "confidence", "support")
    )


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the best mined rule for each distinct set of ``tokens`` that any matches.

    The most confident rule wins, then the best supported, then the longest.
    """
    index = rules.select("*", F.explode("antecedent").alias("token"))
    best = Window.partitionBy("tokens").orderBy(
        F.desc("confidence"), F.desc("support"), F.desc(F.size("antecedent")), "antecedent", "verdict"
    )
    return (
        token_sets.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .groupBy("tokens", "antecedent", "verdict", "confidence", "support")
        .agg(F.count("*").alias("matched"))
        .where(F.col("matched") == F.size("antecedent"))
        .withColumn("place", F.row_number().over(best))
        .where("place = 1")
        .select("tokens", F.col("verdict").alias("mined"))
    )


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    ``rule`` is the longest stated rule that fits, else null; then the mined
    rules decide, and ``default`` where none matches, as for null urls and
    those without ``://``. Columns already named so are replaced. Repeated
    rows get the same verdict, an empty table stays empty.
    """
    parted = (
        pages.withColumn("host", host_of(F.col(url)))
        .withColumn("path", path_of(F.col(url)))
        .withColumn("rule", first_fitting(rules, "rule"))
        .withColumn("verdict", first_fitting(rules, "verdict"))
        .withColumn("tokens", url_tokens())
    )
    mined = mine_rules(parted.where("verdict IS NOT NULL").select("tokens", "verdict"))
    open_sets = parted.where("verdict IS NULL").select("tokens").distinct()
    return (
        parted.join(match_rules(open_sets, mined), "tokens", "left")
        .withColumn("verdict", F.coalesce("verdict", "mined", F.lit(default)))
        .drop("tokens", "mined")
    )


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")

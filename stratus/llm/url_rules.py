"""Allowing and blocking URLs by pattern rules that are looked up by their rarest token.

A rule is a regular expression over host and path, with the words that
every matching URL must contain. Each rule is filed under the one of
them that is rarest among the URLs at hand. A URL fetches the rules
filed under its own words, and only those run their expression, so the
work per URL hardly grows with the number of rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
TOKEN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class Rule:
    name: str
    pattern: str      # searched for in host + path
    tokens: tuple[str, ...]  # lower-case words of every match, whole
    verdict: str
    rank: int         # of all rules that match, the highest decides; then the first name


def site_rule(site: str, verdict: str) -> Rule:
    """``host/path``: fits the host and its subdomains where the path begins so; the longest such rule wins."""
    host, slash, path = site.partition("/")
    whole = path[:-len(path.rsplit("/", 1)[-1])] if not path.endswith("/") and path else path
    tokens = re.findall(r"[^\W_]+", f"{host}/{whole}".lower())  # the last word of a path may go on
    return Rule(site, rf"^(?:[^/]*\.)?{re.escape(host + slash + path)}", tuple(tokens), verdict, 1_000 + len(site))


def host_word_rule(word: str, verdict: str) -> Rule:
    """Fits hosts that have the word as a whole part between dots and hyphens."""
    return Rule(f"*{word}*", rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|$)", (word,), verdict, 0)


# Decisions on single sites; they go before all general rules.
SITE_RULES = (
    site_rule("org/", ALLOW),
    site_rule("example.org/es/", BLOCK),
    site_rule("example.org/en/1", BLOCK),
    site_rule("com/fr/", ALLOW),
    site_rule("com/de/", BLOCK),
)

# Words in host names of sites that are of no use as text.
UNWANTED_WORDS = ("adult", "betting", "casino", "escort", "gambling", "lottery", "pharmacy", "pills", "poker",
                  "porn", "replica", "sex", "spam", "torrent", "viagra", "warez", "xxx")
GENERAL_RULES = tuple(host_word_rule(word, BLOCK) for word in UNWANTED_WORDS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with host, path, rule and verdict added (columns of these names are replaced).

    ``rule`` is the name of the deciding rule; it is null and the verdict
    is ``otherwise`` where none matches. Rows without a usable ``url``
    have an empty host and path, which no rule of a site fits.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    places = judged.select("host", "path").distinct()
    words = places.select("host", "path", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0)))).alias("token"))

    table = spark.createDataFrame([(r.name, r.pattern, list(r.tokens), r.verdict, r.rank) for r in rules],
                                  "rule string, pattern string, tokens array<string>, verdict string, rank int")
    named = table.select("rule", "pattern", "verdict", "rank", F.explode("tokens").alias("token"))
    counts = words.join(named.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    index = named.join(counts, "token").groupBy("rule", "pattern", "verdict", "rank").agg(
        F.min_by("token", F.struct("count", "token")).alias("token"))

    matches = words.join(index, "token").where(F.expr("concat(host, path) rlike pattern"))
    best = matches.groupBy("host", "path").agg(
        F.min(F.struct(-F.col("rank"), "rule", "verdict")).alias("best")).select(
        "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    return judged.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise))).select(
        *judged.columns, "rule", "verdict")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the site rule that decides on it, and the verdict."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    site_names = [rule.name for rule in SITE_RULES]
    return judge_urls(pages, SITE_RULES + GENERAL_RULES).select(
        "page_id", "host", "path", F.when(F.col("rule").isin(site_names), F.col("rule")).alias("rule"), "verdict",
        F.col("rule").alias("deciding_rule"))

"""Filtering of web addresses by site rules and a weighted vocabulary."""

from __future__ import annotations

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeworks.llm.tables import read

# Site rules, host and path: the longest that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# One of these words is enough to block an address.
STRICT = ("porn", "porno", "xxx", "casino", "casinos", "hentai", "escort", "escorts", "viagra", "cialis", "spam",
          "malware", "phishing", "warez", "nude", "nudes", "sexcam", "camgirls", "jackpot", "slots", "poker")
# Of these, several different ones are needed.
SOFT = ("adult", "sex", "x", "bet", "bets", "betting", "free", "win", "bonus", "cheap", "pill", "pills", "loan",
        "loans", "ad", "ads", "track", "tracker", "click", "clicks", "banner", "popup", "farm", "crack", "keygen",
        "torrent", "dating", "singles", "replica", "diet", "promo", "deal", "deals")
SOFT_NEEDED = 2


def vocabulary(strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT) -> ahocorasick.Automaton:
    """An automaton that finds every term and tells its length and kind."""
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (len(term), False, term))
    for term in strict:
        found.add_word(term, (len(term), True, term))
    found.make_automaton()
    return found


def is_unwanted(address: str, terms: ahocorasick.Automaton, needed: int = SOFT_NEEDED) -> bool:
    """Whether whole words of ``address`` include a strict or ``needed`` different soft terms."""
    soft = set()
    for end, (length, strict, term) in terms.iter(address):
        start = end - length + 1
        if (start and address[start - 1].isalnum()) or address[end + 1:end + 2].isalnum():
            continue
        if strict:
            return True
        soft.add(term)
    return len(soft) >= needed


def _rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fitting rule, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, _, start = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}"), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    A rule decides if one fits, the vocabulary otherwise. A null address, or one
    without ``://``, has an empty host and path and is allowed.
    """
    rules = RULES if rules is None else rules

    @F.pandas_udf("boolean")
    def unwanted(address: pd.Series) -> pd.Series:
        terms = vocabulary()
        return address.map(lambda a: is_unwanted(a, terms)).astype(bool)

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce("url", F.lit(""))
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    split = pages.select("page_id", F.translate(F.regexp_extract(url, parts, 1), capitals, capitals.lower()).alias("host"),
                         F.regexp_extract(url, parts, 2).alias("path"))
    return (split.withColumn("rule", _rule(F.col("host"), F.col("path"), rules))
            .withColumn("unwanted", unwanted(F.concat("host", F.lower("path"))))
            .withColumn("verdict", F.coalesce(
                *[F.when(F.col("rule") == r, v) for r, v in rules.items()],
                F.when(F.col("unwanted"), "block").otherwise("allow")))
            .drop("unwanted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(read(spark, data_dir, "pages"))

"""Reject pages by the terms in their address, with allow and block rules on top.

A weighted vocabulary holds strict terms, one of which is enough to reject an
address, and soft terms, of which several different ones are needed.  All are
found in one pass over the address with an Aho-Corasick automaton; a hit
counts only between non-alphanumeric characters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import ascii_lower, table

STRICT_TERMS = ("casino", "escort", "hentai", "malware", "phishing", "porn", "sex", "spam", "viagra", "warez", "xxx")
SOFT_TERMS = (
    "adult", "ads", "bet", "bets", "bonus", "cheap", "click", "crack", "dating", "deal", "drugs", "farm", "free",
    "jackpot", "loan", "nude", "pills", "poker", "prize", "promo", "slots", "track", "win", "x",
)


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


HOST_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


@lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for weight, terms in ((1, soft), (2, strict)):
        for term in terms:
            found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def count_terms(url: str | None, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Number of different strict and soft terms that stand alone in a lower-cased address."""
    if not url or not (strict or soft):
        return 0, 0
    hits: tuple[set, set] = (set(), set())
    for end, (term, weight) in _automaton(strict, soft).iter(url):
        start = end - len(term) + 1
        if not (url[start - 1 : start].isalnum() or url[end + 1 : end + 2].isalnum()):
            hits[weight == 2].add(term)
    return len(hits[1]), len(hits[0])


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for NULL and for an address without ``://``."""
    rest = F.get(F.split(url, "://", 2), F.lit(1))
    parts = r"^([^/?#]*)([^?#]*)"
    return (
        F.coalesce(ascii_lower(F.regexp_extract(rest, parts, 1)), F.lit("")),
        F.coalesce(F.regexp_extract(rest, parts, 2), F.lit("")),
    )


def first_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        on_host = (host == rule.host) | host.endswith("." + rule.host)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fit = F.when(on_host & path.startswith(rule.path), found).otherwise(fit)
    return fit


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = HOST_RULES, strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_hits`` and ``soft_hits`` to each row with a ``url``.

    A fitting rule decides; otherwise one strict term or ``soft_limit``
    different soft terms block the page.  A NULL address has no host, no path
    and no hits, so it is allowed.  Input columns with the added names are
    replaced; repeated rows are each judged.
    """

    @F.pandas_udf("strict int, soft int")
    def term_hits(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_terms(u, strict, soft) for u in urls], columns=["strict", "soft"], dtype="int32")

    host, path = host_and_path(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path, "_hits": term_hits(ascii_lower(F.col("url")))})
    judged = judged.withColumn("_rule", first_rule(F.col("host"), F.col("path"), rules))
    by_terms = F.when((F.col("_hits.strict") > 0) | (F.col("_hits.soft") >= soft_limit), "block").otherwise("allow")
    return judged.withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce(F.col("_rule.verdict"), by_terms),
        "strict_hits": F.col("_hits.strict"),
        "soft_hits": F.col("_hits.soft"),
    }).drop("_hits", "_rule")


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")

"""Judging pages by their address: host and path rules first, then a weighted
vocabulary of terms that unwanted sites put into their addresses."""

from __future__ import annotations

import functools
import string
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Rules as (verdict, host, path). A rule covers the host and its subdomains.
RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# One of these rejects an address.
STRICT_TERMS = ("bdsm", "camgirl", "camgirls", "casino", "cialis", "erotic", "erotica", "escort",
                "escorts", "fetish", "hentai", "keygen", "malware", "milf", "nudes", "phishing",
                "porn", "porno", "pornstar", "sex", "sexcam", "spam", "viagra", "warez", "xxx")
# Each of these is harmless alone.
SOFT_TERMS = ("ads", "adult", "bet", "bets", "betting", "bonus", "cam", "cheap", "click", "coupon",
              "crack", "dating", "farm", "free", "gambling", "hookup", "jackpot", "lingerie", "loan",
              "loans", "lottery", "nude", "payday", "pharmacy", "pills", "poker", "prize", "replica",
              "roulette", "serial", "sexy", "slots", "torrent", "track", "win", "x")
SOFT_NEEDED = 2
MOST_TERMS = 1_000_000


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of an address. Both are empty if
    it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


@functools.lru_cache(maxsize=4)
def _vocabulary(strict: tuple[str, ...], soft: tuple[str, ...], needed: int):
    terms = ahocorasick.Automaton()
    for weight, words in ((1, soft), (needed, strict)):
        for word in words:
            terms.add_word(word, (word, weight))
    terms.make_automaton()
    return terms


def unwanted(address: str, strict: tuple[str, ...] = STRICT_TERMS,
             soft: tuple[str, ...] = SOFT_TERMS, needed: int = SOFT_NEEDED) -> bool:
    """Whether one strict term or ``needed`` different soft terms stand in the
    address as words, with no letter or digit on either side."""
    address = address.lower()
    weights = {}
    for last, (word, weight) in _vocabulary(strict, soft, needed).iter(address):
        before, after = address[:last - len(word) + 1][-1:], address[last + 1:last + 2]
        if not before.isalnum() and not after.isalnum():
            weights[word] = weight
    return sum(weights.values()) >= needed


def fitting_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]):
    """The longest rule that covers host and path, as (rule, verdict), or None."""
    labels = host.split(".")
    found = [(domain + start, verdict)
             for domain in (".".join(labels[i:]) for i in range(len(labels)))
             for start, verdict in rules.get(domain, ()) if path.startswith(start)]
    return max(found, key=lambda rule: len(rule[0]), default=None)


def terms_of(vocabulary: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """The strict and the soft terms of a table with ``term`` and ``strict``, in lower
    case. Null and empty terms are left out; a repeated term is strict if any of its
    rows says so. Every task holds the terms, so more than MOST_TERMS are refused."""
    rows = (vocabulary.where("term <> ''").groupBy(F.lower("term").alias("term"))
            .agg(F.coalesce(F.max("strict"), F.lit(False)).alias("strict"))
            .limit(MOST_TERMS + 1).collect())
    if len(rows) > MOST_TERMS:
        raise ValueError(f"a vocabulary may hold at most {MOST_TERMS} terms")
    return (tuple(sorted(row.term for row in rows if row.strict)),
            tuple(sorted(row.term for row in rows if not row.strict)))


def judge(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES,
          vocabulary: DataFrame | None = None) -> DataFrame:
    """One verdict for each page: that of the longest fitting rule, else that of
    the vocabulary, a table with ``term`` and ``strict`` (default: the terms above).
    Null and odd addresses hold no term and are allowed. Repeated pages are judged
    each on their own."""
    strict, soft = (STRICT_TERMS, SOFT_TERMS) if vocabulary is None else terms_of(vocabulary)
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, host, path in rules:
        by_host.setdefault(host, []).append((path, verdict))

    @F.pandas_udf("rule string, verdict string")
    def verdicts(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for urls, hosts, paths in columns:
            yield pd.DataFrame(
                [fitting_rule(host, path, by_host)
                 or (None, BLOCK if unwanted(url or "", strict, soft) else ALLOW)
                 for url, host, path in zip(urls, hosts, paths)], columns=["rule", "verdict"])

    host, path = host_and_path()
    return (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
            .withColumn("judged", verdicts("url", "host", "path"))
            .select("page_id", "host", "path", "judged.rule", "judged.verdict"))


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every page."""
    return judge(spark.read.parquet(f"{root}/pages.parquet"))

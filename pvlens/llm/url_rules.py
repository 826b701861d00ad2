"""Judge web addresses by allow and block rules without trying every rule on every url.

A rule is a regular expression with the literal tokens that any matching address
must contain.  Each rule is filed under the one of its tokens that is rarest among
the addresses at hand; an address looks up its own tokens and runs only the rules
found there.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Separates tokens in an address.
BETWEEN_TOKENS = r"[^\p{L}\p{N}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words that make an address unwanted where no site rule speaks for it.
UNWANTED_WORDS = ("casino", "escort", "porn", "torrent", "viagra", "xxx")


def host_of(url: Column) -> Column:
    """The host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path after the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(rule: str, action: str) -> dict:
    """A rule for a host with all its subdomains and every path below the rule's own, like ``example.net/en/``."""
    host, slash, path = rule.partition("/")
    address = host.lower() + slash + path
    words = re.findall(r"[^\W_]+", address)
    if slash and path and re.match(r"[^\W_]", address[-1]):
        words.pop()  # the path may go on inside this word
    quoted = re.sub(r"([^\w/])", r"\\\1", address)
    return {
        "rule": rule, "action": action, "pattern": rf"^(?:[^/]*\.)?{quoted}" + ("" if slash else "(?:/|$)"),
        "tokens": words, "rank": 1_000_000 + len(rule),
    }


def word_rule(word: str, action: str) -> dict:
    """A rule for addresses that hold a word anywhere; any site rule goes before it."""
    return {"rule": None, "action": action, "pattern": rf"(?<![\p{{L}}\p{{N}}]){word}(?![\p{{L}}\p{{N}}])", "tokens": [word], "rank": len(word)}


def rule_table(spark: SparkSession, rules: list[dict]) -> DataFrame:
    """Rules as a table.  Long lists are better stored with the same columns and read from there."""
    rows = F.array(*(
        F.struct(
            F.lit(r["rule"]).cast("string").alias("rule"), F.lit(r["action"]).alias("action"), F.lit(r["pattern"]).alias("pattern"),
            F.array(*map(F.lit, r["tokens"])).cast("array<string>").alias("tokens"), F.lit(r["rank"]).alias("rank"),
        ) for r in rules
    ))
    return spark.range(0, 1, 1, 1).select(F.inline(rows))


def _tokens(address: Column) -> Column:
    """The address's distinct tokens, with the empty one under which rules without a token are filed."""
    return F.array_distinct(F.concat(F.split(address, BETWEEN_TOKENS), F.array(F.lit(""))))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The verdict on every row's ``url``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``rule``, ``action``, ``pattern`` (searched in host plus path),
    ``tokens`` and ``rank``; the matching rule of the highest rank decides, ties by
    pattern.  Without one the verdict is ``otherwise``.  Every row is kept, repeated
    ones too; a null url, or one without ``://``, has an empty host and path.  Other
    columns of ``pages`` are left out.
    """
    pages = pages.select("page_id", "url")
    tokens = (
        pages.where("url IS NOT NULL").distinct()
        .select("url", F.concat(host_of(F.col("url")), path_of(F.col("url"))).alias("address"))
        .select("url", "address", F.explode(_tokens(F.col("address"))).alias("token"))
    )
    filed = rules.select("pattern", "action", "rule", "rank", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))).alias("token"))
    seen = tokens.join(filed.select("token").distinct(), "token").groupBy("token").count()
    index = (
        filed.join(seen, "token", "left")
        .groupBy("pattern", "action", "rule", "rank")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("rarest"))
        .select("pattern", "action", "rule", "rank", F.col("rarest.token").alias("token"))
    )
    verdicts = (
        tokens.join(index, "token")
        .where(F.rlike("address", F.col("pattern")))
        .groupBy("url")
        .agg(F.max(F.struct("rank", "pattern", "rule", "action")).alias("best"))
    )
    return pages.join(verdicts, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(otherwise)).alias("verdict"),
    )

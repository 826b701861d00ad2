"""Url verdicts against trying every rule on every url."""

from __future__ import annotations

from pvlens.llm import url_rules

SITES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("a.b/pre", "block"), ("whole.io", "block")]
URLS = [
    None, "", "no scheme", "http://", "http://net", "http://net/", "https://x.NET/a?b#c", "http://m.example.net/en/25#top", "http://example.net/en",
    "http://badexample.net/en/1", "http://example.com/de/1", "http://example.com/DE/1", "http://w.example.org/fr/x", "http://example.org?u=http://example.net/en/",
    "http://a.b/prefix/x", "http://a.b/other", "http://axb/prefix", "http://whole.io", "http://sub.whole.io?x", "http://whole.iot/", "http://example.net/en/casino", "http://free-casino.com/",
    "http://casinoroyal.com/", "ftp://é.net/ü\nx", "http://example.com:80/de/",
]


def _expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = lambda s, ends: s[: min([s.find(c) for c in ends if c in s] or [len(s)])]
    host = cut(rest, "/?#")
    path = cut(rest[len(host):], "?#")
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule, action in SITES:
        site, _, below = rule.partition("/")
        below = "/" + below if "/" in rule else ""
        if (host == site or host.endswith("." + site)) and path.startswith(below):
            fits.append((len(rule), rule, action))
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    words = "".join(c if c.isalnum() else " " for c in host + path).split()
    return host, path, None, "block" if "casino" in words else "allow"


def test_verdicts_match_trying_every_rule(spark):
    rows = [(i, u, "x", "y") for i, u in enumerate(URLS)] + [(4, URLS[4], "x", "y"), (None, URLS[7], None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string, token string")
    rules = url_rules.rule_table(spark, [url_rules.site_rule(*r) for r in SITES] + [url_rules.word_rule("casino", "block")])
    got = sorted(map(tuple, url_rules.judge_urls(pages, rules).collect()), key=repr)
    assert got == sorted(((r[0], *_expected(r[1])) for r in rows), key=repr)


def test_an_empty_table_gives_no_verdicts(spark):
    rules = url_rules.rule_table(spark, [url_rules.site_rule("net/", "block")])
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0

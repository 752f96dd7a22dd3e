"""URL rules: trie and join agree with a brute-force search; odd URLs."""

from folioflow.llm.url_filter import Rule, judge_urls

RULES = [
    Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"), Rule("block", "a.org", "/fr/x"), Rule("allow", "a.org", "/fr/x"),
]
URLS = [
    "http://www.Example.NET/en/1", "https://example.net/enx", "http://x.net", "http://badnet/", "ftp://example.com/de/?q=/x",
    "http://m.example.com/de", "http://org/fr/", "http://b.a.org/fr/xyz/1#top", "no scheme", "", None, "http://a://b/c", "http://net./",
]


def brute(url):
    url = url or ""
    rest = url.split("://", 1)[1] if "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (r.host.count("."), len(r.path), r.verdict), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_trie_and_join_match_brute_force(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*URLS, URLS[0]])], "page_id long, url string, host string")
    for limit in (100, 1):
        got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, RULES, max_trie_rules=limit).collect()}
        assert got == {i: brute(u) for i, u in enumerate([*URLS, URLS[0]])}
        assert judge_urls(pages.limit(0), RULES, max_trie_rules=limit).count() == 0

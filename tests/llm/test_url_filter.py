"""URL rules against a plain reading of them."""

import random

from storelens.llm import url_filter

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
         ("b.example.com/de/x", "allow")]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), rest[end:]
    path = path[:min((path.find(c) for c in "?#" if c in path), default=len(path))]
    fits = [(len(r), r, v) for r, v in RULES
            if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_rules_match_a_plain_reading(spark):
    rng = random.Random(1)
    pick = lambda *options: rng.choice(options)
    urls = [pick("http", "https", "") + pick("://", "://", ":") + pick("", "a.", "b.", "WWW.", "x.y.")
            + pick("example", "Example", "badexample", "exämple", "") + pick(".net", ".com", ".org", "net", ":80", ".org.")
            + pick("", "/", "/en/", "/de/", "/de", "/fr/x", "/EN/", "//en/", "/de/xy/z") + pick("", "?q=/en/", "#a://b", "/p", "\n")
            for _ in range(1500)] + [None, "", "://", "http://net/", "a://b://example.net/en/", "http://net/" + "x/" * 20000]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_filter.judge(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: plain(u) for i, u in enumerate(urls)}
    assert len(got) == len(urls)
    assert url_filter.judge(pages.limit(0), spark.createDataFrame(RULES, "rule string, verdict string")).count() == 0

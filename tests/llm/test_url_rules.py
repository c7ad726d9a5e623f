import random
import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from shopstream.llm import url_rules
from shopstream.operators.components import connected_components

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

# url: (host, path, rule, verdict)
CASES = {
    "http://A.Example.NET/en/1?q#f": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://example.net/fr": ("example.net", "/fr", "net/", "block"),
    "https://example.net": ("example.net", "", None, "allow"),
    "https://badexample.com/de/x": ("badexample.com", "/de/x", None, "allow"),
    "https://m.example.com/de/x": ("m.example.com", "/de/x", "example.com/de/", "block"),
    "ftp://x.org/fr/?a=://b.net/": ("x.org", "/fr/", "org/fr/", "allow"),
    "://n.net/\n": ("n.net", "/\n", "net/", "block"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def judge(spark, pages, redirects=()):
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, host string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    moves = spark.createDataFrame(list(redirects), "from_url string, to_url string")
    found = url_rules.judge_urls(pages, rules, moves).collect()
    return [tuple(r)[1:5] for r in sorted(found, key=lambda r: r["page_id"])]


def test_rules(spark):
    assert judge(spark, [(u, None) for u in CASES] * 2) == [*CASES.values()] * 2
    assert judge(spark, []) == []


def test_decisions_reach_aliases_and_allow_comes_first(spark):
    canonical = "<head><link href='https://c.example/1' rel=canonical></head>"
    pages = [("http://a.example/", None), ("http://b.example/", "<meta http-equiv='refresh' content='0; url=http://spam.net/x'>"),
             ("http://c.example/0", canonical), ("http://d.example/", None), ("https://x.example.net/en/", None), ("http://spam.net/x", None),
             ("http://spam.net/y", None)]
    moves = [("http://a.example/", "http://b.example/"), ("https://c.example/1", "http://spam.net/y"),
             ("http://d.example/", "https://x.example.net/en/"), ("http://d.example/", "http://z.net/"), (None, "http://a.example/")]
    verdicts = [v for *_, v in judge(spark, pages, moves)]
    assert verdicts == ["block", "block", "block", "allow", "allow", "block", "block"]


def test_uncrawled_and_relative_targets_count(spark):
    canonical = lambda href: f'<link rel="canonical" href="{href}">'
    pages = [("http://a.example/", None), ("http://b.example/x/y?q", canonical("//spam.net/x")), ("http://c.example/x/y", canonical("/page")),
             ("http://d.example/x/y", canonical("../z")), ("http://e.example/x", canonical("?a=1&amp;b=2")), ("http://f.example/x", canonical("mailto:a@spam.net"))]
    moves = [("http://a.example/", "http://spam.net/1"), ("http://c.example/page", "http://spam.net/2"), ("http://d.example/z", "http://spam.net/3"),
             ("http://e.example/x?a=1&b=2", "http://spam.net/4")]
    assert [v for *_, v in judge(spark, pages, moves)] == ["block"] * 5 + ["allow"]


def test_resolved_links(spark):
    page = "https://h.example/a/b/c?q#f"
    # link: full URL, by the rules for relative references
    cases = {link: urljoin(page, link) for link in ("d", "./d", "../d", "../../d", "../../../d", "/d/./e/../g", "?y", "#s", "d/", ".", "..", "//o.example/x", "http://o.example")}
    frame = spark.createDataFrame([(link, page) for link in cases], "link string, page string")
    got = {r[0]: r[1] for r in frame.select("link", url_rules.address(url_rules.resolved(F.col("link"), F.col("page")))).collect()}
    plain = lambda url: url.split("://")[1].split("#")[0]
    assert got == {link: plain(url) for link, url in cases.items()}


def test_random_links_match_a_plain_search(spark):
    pick = random.Random(9)
    hosts = ["x.net", "a.example.net", "example.com", "m.example.com", "b.org", "c.example", "d.example", "e.example", "f.example"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("/", "/en/", "/de/1", "/fr/")]
    pages, moves = [(u, None) for u in pick.sample(urls, 25)], [(pick.choice(urls), pick.choice(urls)) for _ in range(22)]

    def ruled(url):
        host, path = re.match("http://([^/]*)(.*)", url).groups()
        fits = [(len(r), v == "allow", r) for r, v in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        return max(fits, default=(0, None, None))[1:]

    near = {u: {u} for u in urls}
    for a, b in moves:
        joined = near[a] | near[b]
        near |= dict.fromkeys(joined, joined)
    expected = []
    for url, _ in pages:
        own, others = ruled(url)[0], {ruled(u)[0] for u in near[url]} - {None}
        expected.append("allow" if (own if own is not None else True in others or not others) else "block")
    assert [v for *_, v in judge(spark, pages, moves)] == expected
    assert {"allow", "block"} == set(expected)


def test_components_of_long_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 200)] + [(7, i) for i in range(300, 400)] + [(5, 5), (None, 5), (399, 400)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 201)} | {i: 7 for i in [7, *range(300, 401)]}


def test_host_parts_are_columns(spark):
    row = spark.createDataFrame([("HTTP://Ä.Com/x?y#z",)], "url string").select(url_rules.address(F.col("url"))).first()
    assert row[0] == "Ä.com/x?y"

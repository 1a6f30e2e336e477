import random

from pyspark.sql import functions as F

from gridcast.llm import components, url_rules
from gridcast.llm.url_rules import Rule

PAGES = "page_id long, url string, html string"


def test_addresses_are_split_and_spelt_alike(spark):
    urls = ["HTTP://WWW.Example.Org/Es/1.html?ref=x&page=2#top", "nohost", None, "x://", "http://a?b/c", "s://h/p/#f"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = df.select(url_rules.host_of(F.col("url")), url_rules.path_of(F.col("url")), url_rules.canonical_url(F.col("url"))).collect()
    assert [tuple(r) for r in got] == [
        ("www.example.org", "/Es/1.html", "http://example.org/Es/1?page=2"), ("", "", None), ("", "", None),
        ("", "", "http:///"), ("a", "", "http://a/?b/c"), ("h", "/p/", "http://h/p"),
    ]


def test_longest_rule_wins_and_aliases_share_the_rest(spark):
    rules = [Rule("org", "/", "allow"), Rule("bad.org", "/x", "block"), Rule("spam.net", "/", "block")]
    canonical = '<LINK href="{}" rel="canonical">'
    rows = [
        (1, "http://a.bad.org/x1", None), (2, "http://bad.org/y", ""), (3, "http://notbad.org", None),
        (4, "http://plain.net/1", canonical.format("http://spam.net/home")),
        (5, "http://plain.net/2", '<meta http-equiv="refresh" content="0; url=http://plain.net/1">'),
        (6, "http://plain.net/3", canonical.format("http://spam.net/other")), (7, "http://good.org/", canonical.format("http://plain.net/3")),
        (8, None, None), (9, "text", None), (9, "text", None),
    ]
    pages = spark.createDataFrame(rows, PAGES).withColumn("rule", F.lit("clash"))
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(pages, url_rules.page_links(pages), rules).collect()}
    assert got == {
        1: ("bad.org/x", "block"), 2: ("org/", "allow"), 3: (None, "allow"), 4: (None, "block"), 5: (None, "block"),
        6: (None, "allow"), 7: ("org/", "allow"), 8: (None, "allow"), 9: (None, "allow"),
    }
    assert url_rules.judge(pages, url_rules.page_links(pages), rules).count() == len(rows)
    assert url_rules.judge(pages.limit(0), url_rules.page_links(pages.limit(0)), rules).count() == 0


def test_relative_targets_belong_to_the_page(spark):
    base = "https://a.net/x/y.html?q=1"
    expected = {
        "/p": "http://a.net/p", "//b.net/p": "http://b.net/p", "p": "http://a.net/x/p", "../p?z=2": "http://a.net/p?z=2", "./": "http://a.net/x",
        "?z=2": "http://a.net/x/y?z=2", "#top": "http://a.net/x/y?q=1", "/in?to=http://b.net/": "http://a.net/in?to=http://b.net/",
        "http://b.net/p": "http://b.net/p", "mailto:someone": None,
    }
    for form in ('<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'):
        rows = [(i, base, form.format(t)) for i, t in enumerate(expected)]
        links = {(r.a, r.b) for r in url_rules.page_links(spark.createDataFrame(rows, PAGES)).collect()}
        assert links == {(base, b) for b in expected.values() if b}
    pages = spark.createDataFrame([(1, "http://a.net", '<link rel="canonical" href="p">'), (2, "text", '<link rel="canonical" href="/p">')], PAGES)
    assert {r.b for r in url_rules.page_links(pages).collect()} == {"http://a.net/", "http://a.net/p"}


def test_components_equal_a_sequential_search(spark, monkeypatch):
    draw = random.Random(5)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    expected = {x: find(x) for x in root if find(x) != x}
    df = spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    assert {r.node: r.component for r in components.connected_components(df).collect()} == expected
    monkeypatch.setattr(components, "EDGES_PER_TASK", 50)
    assert {r.node: r.component for r in components.connected_components(df).collect()} == expected

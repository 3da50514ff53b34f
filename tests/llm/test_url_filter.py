from tillcast.llm.url_filter import RULES, filter_urls

SCHEMA = "page_id long, url string, host string, template int"


def judged(spark, urls, rules=RULES, **options):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], SCHEMA).repartition(3)
    return {r["page_id"]: r for r in filter_urls(pages, rules, **options).collect()}


def test_parts_and_rules(spark):
    expected = [
        ("http://A.Example.NET/en/1?q=/x", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://example.net/en", "example.net", "/en", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("x://net#top", "net", "", None, "allow"),
        ("x://example.com/de/a#b?c", "example.com", "/de/a", "example.com/de/", "block"),
        ("x://www.example.com/DE/a", "www.example.com", "/DE/a", None, "allow"),
        ("x://a.org/fr/://y", "a.org", "/fr/://y", "org/fr/", "allow"),
        ("x://É.ORG/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        ("x://long.org/" + "a/" * 5000, "long.org", "/" + "a/" * 5000, None, "allow"),
        ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow")]
    out = judged(spark, [e[0] for e in expected])
    for i, (_, *want) in enumerate(expected):
        assert [out[i][k] for k in ("host", "path", "rule", "verdict")] == want


def test_numbers_become_wildcards_and_bad_templates_are_refused(spark):
    urls = [f"http://s.com/shop/{i}.html" for i in range(60)] + [f"http://s.com/news/{i}" for i in range(60)]
    urls += ["http://s.com/shop/new.html", "http://t.com/shop/1.html"]
    rules = {f"s.com/shop/{i}.html": "block" for i in range(20)} | {f"s.com/news/{i}": "allow" for i in range(6)}
    out = judged(spark, urls, rules)
    assert {out[i]["template"] for i in range(60)} == {"/shop/{n}.html"}
    assert {out[i]["verdict"] for i in range(60)} == {"block"}
    assert {out[i]["verdict"] for i in range(60, 120)} == {"allow"}
    assert out[120]["verdict"] == out[121]["verdict"] == "allow"


def test_similar_branches_share_their_labels(spark):
    urls = [f"http://s.com/{part}/{i}" for part in ("a", "b") for i in range(20)]
    rules = {"s.com/b/1": "block"} | {f"s.com/a/{i}": "block" for i in range(10, 20)}
    out = judged(spark, urls, rules)
    assert {r["verdict"] for r in out.values()} == {"block"}


def test_empty_table_and_repeats(spark):
    assert judged(spark, []) == {}
    pages = spark.createDataFrame([(1, "http://a.org/fr/", None, 0)] * 3 + [(None, None, None, 0)], SCHEMA)
    assert filter_urls(pages, RULES).count() == 4


def test_paths_that_differ_far_down_have_templates_of_their_own(spark):
    urls = [f"http://s.com/a/b/{i}/c/{part}/{i}" for part in ("spam", "fine") for i in range(20)]
    rules = {f"s.com/a/b/{i}/c/{part}/": verdict for part, verdict in (("spam", "block"), ("fine", "allow")) for i in range(10)}
    out = judged(spark, urls, rules)
    assert {out[i]["template"] for i in range(20)} == {"/a/b/{n}/c/spam/{n}"}
    assert [out[i]["verdict"] for i in range(40)] == ["block"] * 20 + ["allow"] * 20

import random

from orchard.llm import url_rules

RULES = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("x.net", "/e", "block"), ("b.org", "", "block"), ("B.org", "", "allow"), ("c.b.org", "/p/q/r", "allow"), ("", "/", "block"),
         (None, "/", "block")]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    for sign in "?#":
        rest = rest.split(sign, 1)[0] if sign == "#" or "#" not in rest.split("?", 1)[0] else rest
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def brute(url):
    host, path = parts(url)
    fits = [(len(h + p), len(h), v != "allow", h.lower() + p, v) for h, p, v in RULES
            if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_verdicts_equal_brute_force(spark):
    r = random.Random(5)
    hosts = ["a.com", "WWW.a.com", "x.www.A.com", "com", "xcom", "net", "y.x.net", "x.net", "b.org", "c.b.org", "d.c.b.org", "", "É.com", "a.com.", "a.com:80"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/EN/1", "/es/2", "/e", "/p/q/r", "/p/q/rs/t", "//en/", "/" + "long/" * 5000]
    ends = ["", "?q=/en/", "#/es/", "?a#b", "#a?b"]
    urls = [None, "", "a.com/en/", "://a.com/en/", "https://", "x://a.com\n/en/", "http://a.com/en/://net/es/"]
    urls += [r.choice(["http", "", "a b"]) + "://" + r.choice(hosts) + r.choice(paths) + r.choice(ends) for _ in range(1500)]
    rows = [(i if i % 50 else None, u, "clash", "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, id string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_rules.judge(pages, rules)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((i, *brute(u)) for i, u, *_ in rows), key=repr)
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert {(r.rule, r.verdict) for r in url_rules.judge(pages, rules.limit(0), default="block").collect()} == {(None, "block")}

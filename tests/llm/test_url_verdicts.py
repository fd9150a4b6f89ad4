import random
import re

from payrank.llm import url_filter


def test_owners_of_hosts(spark):
    owners = {
        "a.co.uk": ("a.co.uk", "co.uk"), "www.b.co.uk": ("b.co.uk", "co.uk"), "x.y.example.com:8080": ("example.com", "com"),
        "co.uk": ("co.uk", "co.uk"), "localhost": ("localhost", "localhost"), "10.0.0.1:80": ("10.0.0.1", "10.0.0.1"),
        "10.0.0.2": ("10.0.0.2", "10.0.0.2"), "me@shop.example.org.": ("example.org", "org"), "": ("", ""),
        "[::1]:80": ("[::1]", "[::1]"), "example.com.:443": ("example.com", "com"),
    }
    hosts = spark.createDataFrame([(h,) for h in owners], "host string")
    assert {r["host"]: (r["domain"], r["suffix"]) for r in url_filter.with_domain(hosts).collect()} == owners


def test_labelled_pages_decide_reputation(spark):
    # made-up labels: one owner's pages are junk, another's under the same suffix are not
    labels = {"spam.co.uk": 1, "www.spam.co.uk": 1, "good.co.uk": 0, "fine.example": 0}
    rows = [(k, f"http://{h}/{k}", junk) for h, junk in labels.items() for k in range(60)]
    rows += [(-1, "http://new.spam.co.uk/", None), (-2, "http://new.good.co.uk/", None), (-3, "http://other.co.uk/", None)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, junk int")).collect()
    assert {r["host"] for r in found if r["verdict"] == "block"} - {"new.spam.co.uk"} == {"spam.co.uk", "www.spam.co.uk"}
    shares = {r["host"]: r["junk_share"] for r in found}
    assert shares["new.spam.co.uk"] > shares["other.co.uk"] > shares["new.good.co.uk"]


def judged_by_hand(url):
    """Host, path, rule and its verdict, by trying each rule on each parent domain."""
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", after)[0]
    path = re.split("[?#]", after[len(host):])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    labels = host.split(".")
    parents = {".".join(labels[k:]) for k in range(len(labels))}
    fitting = [r for r in url_filter.RULES if r.host in parents and path[:len(r.path)] == r.path]
    best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_rules_match_brute_force(spark):
    rng = random.Random(2)
    hosts = ["example.org", "WWW.Example.ORG", "notexample.org", "org", "shop.com", "com", "xcom", "a.net", "É.com", "example.org:80", ""]
    paths = ["", "/", "/es/", "/es", "/es/x", "/en/1", "/en/12", "/en/2", "/fr/a", "/de/b", "/DE/b", "//de/"]
    urls = [None, "", "no scheme/de/", "://", "http://com/de/://org/"]
    urls += [f"{rng.choice(['http', 'https', ''])}://{h}{p}{rng.choice(['', '?q=/de/', '#/es/', '?a#b'])}" for h in hosts for p in paths]
    pages = spark.createDataFrame([(k, u, 0) for k, u in enumerate(urls)], "page_id long, url string, junk int")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert found == {k: judged_by_hand(u) for k, u in enumerate(urls)}
    assert {v[2] for v in found.values()} == {r.text for r in url_filter.RULES} | {None}


def test_no_pages_no_verdicts(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, junk int")).count() == 0

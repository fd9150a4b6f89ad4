from payrank.functions.html_links import page_hrefs
from payrank.operators import links

BASE = "https://a.example/d/p?q=1#top"

# Cases of anchor markup, each with the links it must yield (made up for the test).
CASES = [
    ('<a href="c">', ["https://a.example/d/c"]),
    ('<a href="../../../c">', ["https://a.example/c"]),
    ('<a href="//b.example/x">', ["https://b.example/x"]),
    ('<a href="?q=2">', ["https://a.example/d/p?q=2"]),
    ('<a href="#f">', ["https://a.example/d/p?q=1#f"]),
    ('<a href="">', ["https://a.example/d/p?q=1#top"]),
    ("<A HREF=/u>", ["https://a.example/u"]),
    ("<a href='/e?a=1&amp;b=2'>", ["https://a.example/e?a=1&b=2"]),
    ('<a title="x>y" href="/é">', ["https://a.example/é"]),
    ('<a href="/c"><a href="/c">', ["https://a.example/c", "https://a.example/c"]),
    ('<a href="httpx://q">', ["httpx://q"]),
    ('<a href="HTTP://B.example/X">', []),
    ('<a href="mailto:x@a.example"><a name="n">', []),
    ("<!-- <a href=\"/c\"> --><script>\"<a href='/j'>\"</script>", []),
    ('<a href="/ok"><a href="http://[bad">', []),
    ('<a href="  /padded  ">', ["https://a.example/padded  "]),
    ('<a href="/t\tab\n">', ["https://a.example/tab"]),
]


def _kept(html):
    return [r[2] for r in page_hrefs(BASE, html) if r[3]]


def test_link_cases():
    for html, expected in CASES:
        assert _kept(html) == expected, html


def test_bad_href_fails_page_and_positions():
    rows = page_hrefs(BASE, '<a href="/a"><a href="mailto:m"><a href="/b">')
    assert [(r[0], r[4]) for r in rows] == [(1, 1), (2, None), (3, 2)]
    bad = page_hrefs(BASE, '<a href="/ok"><a href="http://[bad">')
    assert [r[2] for r in bad] == ["https://a.example/ok", None] and not any(r[3] for r in bad)


def test_parse_pages_on_spark(spark):
    pages = spark.createDataFrame(
        [
            ("https://a.example/", 1, 200, '<a href="/x"><a href="/x"><a href="y">'),
            ("https://a.example/gone", 2, 404, '<a href="/x">'),
            ("https://a.example/empty", 3, 503, None),
            ("https://a.example/nobody", 4, 200, None),
            ("https://a.example/bad", 5, 200, '<a href="/ok"><a href="http://[bad">'),
            ("https://a.example/none", 6, 200, "<p>no links</p>"),
        ],
        "url string, fetch_id bigint, status int, html string",
    )
    parsed = links.parse_pages(pages)
    adj = {r["url"]: (r["links"], r["error"]) for r in links.page_adjacency(parsed).collect()}
    assert adj["https://a.example/"] == (["https://a.example/x", "https://a.example/x", "https://a.example/y"], False)
    assert adj["https://a.example/gone"] == ([], True)
    assert adj["https://a.example/bad"] == ([], True)
    assert adj["https://a.example/none"] == ([], False)
    reasons = {r["url"]: r["reason"] for r in links.fetch_errors(parsed).collect()}
    assert reasons == {"https://a.example/gone": "status", "https://a.example/empty": "status",
                       "https://a.example/nobody": "no_body", "https://a.example/bad": "bad_href"}
    audit = links.href_audit(parsed).collect()
    assert {r["url"] for r in audit} == {"https://a.example/", "https://a.example/bad"}

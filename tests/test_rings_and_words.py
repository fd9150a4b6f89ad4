import os
import random
import unicodedata
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from payrank.functions.html_text import page_text
from payrank.operators import fraud, word_index
from payrank.plans import fraud_jobs, rank_jobs


def rings_by_hand(payments):
    """Union-find over (payer, payee) of fraudulent payments."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for payer, payee, flag in payments:
        if flag == "1":
            ends = sorted(root(x) for x in (payer, payee) if x)
            if ends:
                parent[ends[-1]] = ends[0]
    rings = {x: root(x) for x in parent}
    sizes = Counter(rings.values())
    return {(x, r, sizes[r]) for x, r in rings.items()}


def test_fraud_rings_match_union_find(spark):
    rng = random.Random(5)
    rows = [(f"A{rng.randrange(400)}", f"B{rng.randrange(400)}", rng.choice("011")) for _ in range(400)]
    rows += [(f"chain{k:03}", f"chain{k + 1:03}", "1") for k in range(120)]  # one long chain
    rows += [("hub", f"spoke{k}", "1") for k in range(300)]
    # made-up odd rows: no account, one account, itself, other flags, case, white space, astral and last BMP characters
    rows += [(None, "", "1"), (None, "alone", "1"), ("self", "self", "1"), ("x", "y", "1.0"), ("x", "y", None),
             ("Case", "case ", "1"), ("\U0001f600", "￮", "1")] * 2
    found = fraud.fraud_rings(spark.createDataFrame(rows, "payer string, payee string, isFraud string")).collect()
    assert len(found) == len({r["account"] for r in found})
    assert {tuple(r) for r in found} == rings_by_hand(rows)


def test_no_fraud_no_rings(spark):
    none = spark.createDataFrame([("a", "b", "0")], "payer string, payee string, isFraud string")
    assert fraud.fraud_rings(none).count() == 0


def test_fraud_rings_of_stored_payments(spark, sf_dir):
    table = pq.read_table(os.path.join(sf_dir, "payments.parquet"), columns=["payer", "payee", "isFraud"]).to_pydict()
    found = {tuple(r) for r in fraud_jobs.fraud_rings(spark, sf_dir).collect()}
    assert found == rings_by_hand(zip(table["payer"], table["payee"], table["isFraud"]))


def words_by_hand(text):
    """Runs of letters, marks and decimal digits, told apart by Unicode category."""
    kept = (c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return {w.lower() for w in "".join(kept).split(" ") if w}


def test_page_text_is_what_a_reader_sees():
    page = ("<title>Caf&eacute; &amp; Bar</title><style>p {color: red}</style><!-- hidden --><p class='no'>one<b>two</b>"
            "<script>if (a < b) no()</script>three &lt;four&gt; 5 < 6<![odd[x]>seven<script/>eight")
    assert words_by_hand(page_text(page)) == {"café", "bar", "one", "two", "three", "four", "5", "6", "seven", "eight"}


def test_words_of_any_script(spark):
    texts = ["Ünï-code é x_y ٣٤ ½ Ⅷ 東京 don't", "", "A a À", None]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(word_index.distinct_words("t")).collect()]
    assert [set(f or ()) for f in found] == [words_by_hand(t or "") for t in texts]


def test_word_top_pages(spark, sf_dir):
    latest = {}
    for r in pq.read_table(os.path.join(sf_dir, "web_pages.parquet")).to_pylist():
        if r["url"] not in latest or (r["fetched_at"], r["fetch_id"]) > (latest[r["url"]]["fetched_at"], latest[r["url"]]["fetch_id"]):
            latest[r["url"]] = r
    ranks = {r["url"]: r["rank"] for r in rank_jobs.pagerank(spark, sf_dir).collect()}
    pages = defaultdict(list)
    for url, r in latest.items():
        if r["status"] < 400 and r["html"] is not None:
            for word in words_by_hand(page_text(r["html"])):
                pages[word].append((-round(ranks[url], 6), url))
    want = {(word, k + 1, url) for word, held in pages.items() for k, (_, url) in enumerate(sorted(held)[:20])}
    found = rank_jobs.word_top_pages(spark, sf_dir).collect()
    assert {(r["word"], r["position"], r["url"]) for r in found} == want and len(found) == len(want)
    assert all(abs(r["rank"] - ranks[r["url"]]) < 1e-9 for r in found)


def test_words_are_read_from_a_few_pages_at_a_time(monkeypatch):
    seen = []
    monkeypatch.setattr(word_index, "few_at_a_time", lambda bodies: seen.append(len(bodies)) or [slice(0, len(bodies))])
    batch = pa.record_batch({"url": [f"https://a.example/{k}" for k in range(600)], "html": ["<p>one two"] * 600})
    texts = [t for part in word_index.page_texts([batch], ("url",)) for t in part["text"].to_pylist()]
    assert texts == ["one two"] * 600 and max(seen) <= 256

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from payrank.operators.crawl import Crawl, coverage, crawl_graph
from payrank.sources.page_store import page_store

H = "http://"
# Made-up pages; D is never stored, F has no links.
ADJACENCY = {"A": ["B", "B", "C"], "B": ["C"], "C": ["A", "C", "D"], "E": ["A"], "F": []}
SCHEMA = "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, html string"


def _store(spark, adjacency):
    path = os.path.join(tempfile.mkdtemp(prefix="payrank-test-"), "web_pages.parquet")
    rows = [(k, H + u, dt.datetime(2026, 3, 1), 200, "".join(f"<a href='{H}{t}'>" for t in ts))
            for k, (u, ts) in enumerate(adjacency.items())]
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return page_store(spark, path)


@pytest.fixture(scope="module")
def store(spark):
    return _store(spark, ADJACENCY)


def _crawl(spark, store, seeds, max_level, **kw):
    s = spark.createDataFrame([("s", H + u) for u in seeds], "seed_set string, url string")
    return Crawl(s, store, max_level=max_level, **kw).run()


def _reach(spark, store, seeds, max_level):
    return {r["url"][7:]: r["level"] for r in _crawl(spark, store, seeds, max_level).levels().collect()}


def test_levels_by_depth(spark, store):
    assert _reach(spark, store, ["A"], 0) == {}
    assert _reach(spark, store, ["A"], 1) == {"A": 1}
    assert _reach(spark, store, ["A", "A"], 2) == {"A": 1, "B": 2, "C": 2}
    assert _reach(spark, store, ["A"], 3) == {"A": 1, "B": 2, "C": 2, "D": 3}
    assert _reach(spark, store, ["E", "F"], 2) == {"E": 1, "F": 1, "A": 2}
    assert _reach(spark, store, ["E"], None) == {"E": 1, "A": 2, "B": 3, "C": 3, "D": 4}


def test_link_map_graph_and_coverage(spark, store):
    s = spark.createDataFrame([("s", H + "A"), ("t", H + "D")], "seed_set string, url string")
    lm = Crawl(s, store, max_level=2).run(last_links=True).link_map()
    got = {(r["seed_set"], r["url"][7:]): (r["level"], [u[7:] for u in r["links"]], r["error"]) for r in lm.collect()}
    assert got == {("s", "A"): (1, ["B", "B", "C"], False), ("s", "B"): (2, ["C"], False),
                   ("s", "C"): (2, ["A", "C", "D"], False), ("t", "D"): (1, [], True)}
    edges, vertices = crawl_graph(lm)
    assert edges.filter(F.col("seed_set") == "s").count() == 3 + 1 + 3
    assert {r["url"][7:] for r in vertices.filter(F.col("seed_set") == "s").collect()} == {"A", "B", "C", "D"}
    cov = {r["seed_set"]: tuple(r)[1:] for r in coverage(lm).collect()}
    assert cov["s"] == (3, 0, 7, 4, 1)
    assert cov["t"] == (1, 1, 0, 1, 1)


def test_each_group_has_its_own_limit_and_day(spark, store):
    seeds = spark.createDataFrame(
        [(g, n, dt.date(2026, 3, d), H + "A") for g, n, d in ((1, 3, 1), (2, 1, 5), (3, 0, 5), (4, 3, 28))],
        "g int, n int, day date, url string").union(
        spark.createDataFrame([(5, 3, dt.date(2026, 2, 1), H + "A")], "g int, n int, day date, url string"))
    got = Crawl(seeds, store, groups=("g",), limit_col="n", as_of="day").run(last_links=True).link_map()
    reached = {}
    for r in got.collect():
        reached.setdefault(r["g"], {})[r["url"][7:]] = len(r["links"])
    whole = {"A": 3, "B": 1, "C": 3, "D": 0}
    # group 5 looks at a day before the first fetch
    assert reached == {1: whole, 2: {"A": 3}, 4: whole, 5: {"A": 0}}


def test_only_reached_pages_are_parsed_and_plans_stay_short(spark):
    chain = {f"p{k}": [f"p{k + 1}", "p0", f"missing{k}"] for k in range(12)}
    unreachable = {f"x{k}": ["p0", f"x{k + 1}"] for k in range(500)}
    done = _crawl(spark, _store(spark, chain | unreachable), ["p0"], None)
    assert done.level == 13
    parsed = done.parsed.rows().select("fetch_id").collect()
    assert len(parsed) == len({r[0] for r in parsed}) == len(chain)
    lengths = [len(done._new_urls(level)._jdf.queryExecution().optimizedPlan().toString().splitlines()) for level in (2, 10)]
    assert lengths[0] == lengths[1]
    pages = done.store.parse(done.reached.rows(3).select("url", "fetch_id"))
    plan = pages._jdf.queryExecution().executedPlan().toString()
    assert "html" in plan and "MapInArrow" in plan

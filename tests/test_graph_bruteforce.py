"""The corpus graph jobs against a brute-force version in plain Python over the
same stored pages (latest fetch per URL, parsed page by page, ranks by loops)."""

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from payrank.functions.html_links import page_hrefs
from payrank.plans import link_jobs, rank_jobs


@pytest.fixture(scope="module")
def brute(sf_dir):
    t = pq.read_table(os.path.join(sf_dir, "web_pages.parquet")).to_pylist()
    latest = {}
    for r in t:
        k = (r["fetched_at"], r["fetch_id"])
        if r["url"] not in latest or k > (latest[r["url"]]["fetched_at"], latest[r["url"]]["fetch_id"]):
            latest[r["url"]] = r
    edges = []
    failed = set()
    for url, r in latest.items():
        if r["status"] >= 400 or r["html"] is None:
            failed.add(url)
            continue
        rows = page_hrefs(url, r["html"])
        if any(x[2] is None for x in rows):
            failed.add(url)
        edges += [(url, x[2]) for x in rows if x[3]]
    vertices = sorted(set(latest) | {d for _, d in edges})
    out = Counter(s for s, _ in edges)
    ranks = {v: 1.0 for v in vertices}
    n = len(vertices)
    for _ in range(5):
        mass = sum(ranks[v] for v in vertices if out[v] == 0)
        inflow = defaultdict(float)
        for s, d in edges:
            inflow[d] += ranks[s] / out[s]
        ranks = {v: 0.15 + 0.85 * inflow[v] + 0.85 * mass / n for v in vertices}
    return {"latest": latest, "edges": edges, "vertices": vertices, "failed": failed, "out": out, "ranks": ranks}


def test_summary(spark, sf_dir, brute):
    row = link_jobs.graph_summary(spark, sf_dir).first()
    e = brute["edges"]
    assert row["n_vertices"] == len(brute["vertices"])
    assert row["n_edges"] == len(e)
    assert row["n_distinct_edges"] == len(set(e))
    assert row["n_self_links"] == sum(1 for s, d in e if s == d)
    assert row["n_dangling"] == sum(1 for v in brute["vertices"] if brute["out"][v] == 0)
    assert row["n_stored"] == len(brute["latest"])
    assert row["n_failed"] == len(brute["failed"])


def test_page_links_in_order(spark, sf_dir, brute):
    got = defaultdict(list)
    for r in link_jobs.page_links(spark, sf_dir).collect():
        got[r["url"]].append((r["position"], r["dst"]))
    want = defaultdict(list)
    for s, d in brute["edges"]:
        want[s].append(d)
    assert {u: [d for _, d in sorted(v)] for u, v in got.items()} == dict(want)
    assert all([p for p, _ in sorted(v)] == list(range(1, len(v) + 1)) for v in got.values())


def test_in_degree_and_top(spark, sf_dir, brute):
    into = Counter(d for _, d in brute["edges"])
    got = {r["url"]: r["in_links"] for r in link_jobs.link_in_degree(spark, sf_dir).collect()}
    assert got == {v: into[v] for v in brute["vertices"]}
    top = [r["url"] for r in link_jobs.top_linked_pages(spark, sf_dir).orderBy("position").collect()]
    assert top == sorted(brute["vertices"], key=lambda v: (-into[v], v))[:20]


def test_pagerank_matches_loops(spark, sf_dir, brute):
    got = {r["url"]: r["rank"] for r in rank_jobs.pagerank(spark, sf_dir).collect()}
    assert set(got) == set(brute["ranks"])
    for v, x in brute["ranks"].items():
        assert abs(got[v] - x) < 1e-9
    assert abs(sum(got.values()) - len(got)) < 1e-6


def test_dangling_adjacency_and_hosts(spark, sf_dir, brute):
    out = brute["out"]
    got = {r["url"]: r["stored"] for r in link_jobs.dangling_pages(spark, sf_dir).collect()}
    assert got == {v: v in brute["latest"] for v in brute["vertices"] if out[v] == 0}
    adj = {r["url"]: (r["links"], r["out_degree"]) for r in link_jobs.link_graph_adjacency(spark, sf_dir).collect()}
    want = defaultdict(list)
    for s, d in brute["edges"]:
        want[s].append(d)
    assert adj == {v: (want.get(v, []), len(want.get(v, []))) for v in brute["vertices"]}

    def host(u):
        rest = u.split("://", 1)[1] if "://" in u else ""
        for ch in "/?#":
            rest = rest.split(ch, 1)[0]
        return rest

    hosts = Counter((host(s), host(d)) for s, d in brute["edges"])
    got_hosts = {(r["src_host"], r["dst_host"]): r["n_edges"] for r in link_jobs.host_link_counts(spark, sf_dir).collect()}
    assert got_hosts == dict(hosts)


def test_inflow_and_first_round(spark, sf_dir, brute):
    out = brute["out"]
    inflow = defaultdict(float)
    for s, d in brute["edges"]:
        inflow[d] += 1.0 / out[s]
    got = {r["url"]: r["inflow"] for r in rank_jobs.pagerank_inflow(spark, sf_dir).collect()}
    assert set(got) == set(inflow) and all(abs(got[u] - inflow[u]) < 1e-9 for u in got)
    n = len(brute["vertices"])
    mass = sum(1.0 for v in brute["vertices"] if out[v] == 0)
    step = {r["url"]: r["rank"] for r in rank_jobs.pagerank_step(spark, sf_dir).collect()}
    assert all(abs(step[v] - (0.15 + 0.85 * inflow[v] + 0.85 * mass / n)) < 1e-9 for v in brute["vertices"])


def test_fetch_errors_and_closure(spark, sf_dir, brute):
    got = {r["url"] for r in link_jobs.page_fetch_errors(spark, sf_dir).collect()}
    assert got == brute["failed"]
    links = defaultdict(list)
    for s, d in brute["edges"]:
        links[s].append(d)
    seeds = defaultdict(set)
    for r in pq.read_table(os.path.join(sf_dir, "crawl_seeds.parquet")).to_pylist():
        seeds[r["seed_set"]].add(r["url"])
    want = {}
    for name, urls in seeds.items():
        level = {u: 1 for u in urls}
        frontier = list(urls)
        while frontier:
            nxt = []
            for u in frontier:
                for d in links.get(u, []):
                    if d not in level:
                        level[d] = level[u] + 1
                        nxt.append(d)
            frontier = nxt
        want.update({(name, u): lv for u, lv in level.items()})
    got = {(r["seed_set"], r["url"]): r["level"] for r in rank_jobs.reachable_closure(spark, sf_dir).collect()}
    assert got == want
    step = {(r["seed_set"], r["url"]) for r in rank_jobs.crawl_frontier_step(spark, sf_dir).collect()}
    assert step == {k for k, lv in want.items() if lv == 2}


def test_converged_ranks_near_fixed_point(spark, sf_dir, brute):
    out = brute["out"]
    vertices = brute["vertices"]
    n = len(vertices)
    ranks = {v: 1.0 for v in vertices}
    for _ in range(400):
        mass = sum(ranks[v] for v in vertices if out[v] == 0)
        inflow = defaultdict(float)
        for s, d in brute["edges"]:
            inflow[d] += ranks[s] / out[s]
        ranks = {v: 0.15 + 0.85 * inflow[v] + 0.85 * mass / n for v in vertices}
    got = {r["url"]: r["rank"] for r in rank_jobs.pagerank_converged(spark, sf_dir).collect()}
    assert set(got) == set(ranks)
    assert all(abs(got[v] - ranks[v]) <= 1e-4 * ranks[v] for v in vertices)
    assert abs(sum(got.values()) - n) < 1e-6 * n


def test_broken_links(spark, sf_dir, brute):
    latest = brute["latest"]
    expected = Counter((s, d) for s, d in brute["edges"] if d in latest and latest[d]["status"] >= 400)
    got = {(r["url"], r["dst"]): (r["status"], r["n_links"]) for r in link_jobs.broken_links(spark, sf_dir).collect()}
    assert got == {k: (latest[k[1]]["status"], n) for k, n in expected.items()} and got


def test_links_changed_between_good_fetches(spark, sf_dir):
    expected, last = set(), {}
    rows = pq.read_table(os.path.join(sf_dir, "web_pages.parquet")).to_pylist()
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["fetch_id"])):
        hrefs = page_hrefs(r["url"], r["html"]) if r["status"] < 400 and r["html"] is not None else [(0, "", None, False, None)]
        if any(h[2] is None for h in hrefs):
            continue
        links = {h[2] for h in hrefs if h[3]}
        before, old = last.get(r["url"], (None, links))
        expected |= {(r["fetch_id"], d, r["url"], before, "added" if d in links else "removed") for d in links ^ old}
        last[r["url"]] = (r["fetch_id"], links)
    assert {tuple(r) for r in link_jobs.link_changes_between_fetches(spark, sf_dir).collect()} == expected


def test_host_ranks_and_urls_to_fetch(spark, sf_dir, brute):
    host = lambda u: re.split("[/?#]", u.split("://", 1)[1])[0] if "://" in u else ""
    hosts = {host(v) for v in brute["vertices"]}
    edges = [(host(s), host(d)) for s, d in brute["edges"]]
    out, ranks = Counter(s for s, _ in edges), dict.fromkeys(hosts, 1.0)
    for _ in range(5):
        mass, inflow = sum(r for h, r in ranks.items() if not out[h]), defaultdict(float)
        for s, d in edges:
            inflow[d] += ranks[s] / out[s]
        ranks = {h: 0.15 + 0.85 * inflow[h] + 0.85 * mass / len(hosts) for h in hosts}
    got = {r["host"]: r["rank"] for r in rank_jobs.link_host_pagerank(spark, sf_dir).collect()}
    assert got == pytest.approx(ranks)

    missing = defaultdict(float)
    for url, rank in brute["ranks"].items():
        missing[url.split("#")[0]] += rank
    for url in brute["latest"]:
        missing.pop(url.split("#")[0], None)
    found = rank_jobs.urls_to_fetch(spark, sf_dir).collect()
    assert {r["url"]: r["rank"] for r in found} == pytest.approx(missing)
    by_host = defaultdict(list)
    for r in found:
        assert r["host"] == host(r["url"])
        by_host[r["host"]].append((r["position"], -round(r["rank"], 6), r["url"]))
    for rows in by_host.values():
        assert [p for p, _, _ in sorted(rows)] == list(range(1, len(rows) + 1))
        assert [r[1:] for r in sorted(rows)] == sorted(r[1:] for r in rows)

"""Seed-set and refresh-run rankings against a brute-force version in plain Python:
page store as of a cutoff, breadth-first crawl, PageRank loops, top 20."""

import datetime
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from payrank.functions.html_links import page_hrefs
from payrank.plans import rank_jobs, resume_jobs


def _store(fetches, cutoff=None):
    latest = {}
    for r in fetches:
        if cutoff is not None and not r["fetched_at"] < cutoff:
            continue
        k = (r["fetched_at"], r["fetch_id"])
        if r["url"] not in latest or k > (latest[r["url"]]["fetched_at"], latest[r["url"]]["fetch_id"]):
            latest[r["url"]] = r
    links = {}
    for url, r in latest.items():
        if r["status"] >= 400 or r["html"] is None:
            continue
        rows = page_hrefs(url, r["html"])
        links[url] = [x[2] for x in rows if x[3]]
    return links


def _crawl(links, seeds, max_level):
    level = {s: 1 for s in seeds} if max_level >= 1 else {}
    frontier = sorted(level)
    depth = 1
    while frontier and depth < max_level:
        nxt = []
        for u in frontier:
            for d in links.get(u, []):
                if d not in level:
                    level[d] = depth + 1
                    nxt.append(d)
        frontier, depth = nxt, depth + 1
    return {u: links.get(u, []) for u in level}


def _ranks(link_map, rounds):
    edges = [(u, d) for u, ds in link_map.items() for d in ds]
    vertices = sorted(set(link_map) | {d for _, d in edges})
    out = Counter(u for u, _ in edges)
    ranks = {v: 1.0 for v in vertices}
    for _ in range(rounds):
        mass = sum(ranks[v] for v in vertices if out[v] == 0)
        inflow = defaultdict(float)
        for u, d in edges:
            inflow[d] += ranks[u] / out[u]
        ranks = {v: 0.15 + 0.85 * inflow[v] + 0.85 * mass / len(vertices) for v in vertices}
    return ranks


def _rank(link_map, rounds):
    return sorted(_ranks(link_map, rounds).items(), key=lambda kv: (-round(kv[1], 6), kv[0]))[:20]


@pytest.fixture(scope="module")
def tables(sf_dir):
    read = lambda n: pq.read_table(os.path.join(sf_dir, f"{n}.parquet")).to_pylist()
    return {n: read(n) for n in ("web_pages", "crawl_seeds", "refresh_runs")}


def _seeds(tables):
    seeds = defaultdict(set)
    for r in tables["crawl_seeds"]:
        seeds[r["seed_set"]].add(r["url"])
    return seeds


def _compare(got_rows, want, key):
    got = defaultdict(list)
    for r in got_rows:
        got[r[key]].append((r["position"], r["url"], r["rank"]))
    assert set(got) == set(want)
    for k, rows in got.items():
        rows.sort()
        assert [u for _, u, _ in rows] == [u for u, _ in want[k]], k
        assert all(abs(x - y) < 1e-9 for (_, _, x), (_, y) in zip(rows, want[k]))
        assert [p for p, _, _ in rows] == list(range(1, len(rows) + 1))


def test_rank_from_seeds(spark, sf_dir, tables):
    links = _store(tables["web_pages"])
    want = {s: _rank(_crawl(links, urls, 2), 5) for s, urls in _seeds(tables).items()}
    _compare(rank_jobs.rank_from_seeds(spark, sf_dir).collect(), want, "seed_set")


def test_ranking_sources(spark, sf_dir, tables):
    links = _store(tables["web_pages"])
    want = {}
    for seed_set, urls in _seeds(tables).items():
        link_map = _crawl(links, urls, 2)
        before = _ranks(link_map, 4)
        for url, _ in _rank(link_map, 5):
            for source, targets in link_map.items():
                if url in targets:
                    n = targets.count(url)
                    want[seed_set, url, source] = n, 0.85 * n * before[source] / len(targets)
    got = {(r["seed_set"], r["url"], r["source"]): (r["n_links"], r["contribution"])
           for r in rank_jobs.ranking_sources(spark, sf_dir).collect()}
    assert set(got) == set(want)
    assert all(got[k][0] == n and abs(got[k][1] - given) < 1e-9 for k, (n, given) in want.items())


def test_pagerank_resumes_after_stop(spark, sf_dir, tmp_dir):
    state = os.path.join(tmp_dir, "state")
    resume_jobs.resumable_pagerank(spark, sf_dir, state, stop_after=2)
    saved = resume_jobs.state_of(spark, sf_dir, state)
    assert resume_jobs.last_saved_round(spark, saved, 5) == 2
    resumed = {r["url"]: r["rank"] for r in resume_jobs.resumable_pagerank(spark, sf_dir, state).collect()}
    assert resume_jobs.last_saved_round(spark, saved, 5) == 5
    straight = {r["url"]: r["rank"] for r in rank_jobs.pagerank(spark, sf_dir).collect()}
    assert set(resumed) == set(straight)
    assert all(abs(resumed[u] - straight[u]) < 1e-9 for u in straight)

"""Approximate and sampled jobs against exact computations on the same tables."""

import math
from collections import defaultdict


from payrank.operators import fraud
from payrank.plans import fraud_jobs, link_jobs
from payrank.sources.tables import read_table
from tests.compare import duckdb_rows


def test_quantile_ranks_within_bound(spark, sf_dir):
    _, rows = duckdb_rows(sf_dir, f"SELECT class, amount FROM ({fraud_jobs.FRAUD_LABEL_AMOUNTS_SQL.replace('key', 'class')})")
    by_class = defaultdict(list)
    for c, a in rows:
        by_class[c].append(a)
    got = fraud_jobs.approx_amount_quantiles(spark, sf_dir).collect()
    assert {(r["class"], r["quantile"]) for r in got} == {(c, q) for c in by_class for q in (0.5, 0.9, 0.99)}
    for r in got:
        values = sorted(by_class[r["class"]])
        n = len(values)
        target = math.ceil(r["quantile"] * n)
        low = sum(1 for v in values if v < r["amount"]) + 1
        high = sum(1 for v in values if v <= r["amount"])
        assert r["amount"] in values
        assert low - 0.01 * n <= target <= high + 0.01 * n


def test_full_sample_equals_exact_means(spark, sf_dir):
    payments = read_table(spark, sf_dir, "payments")
    exact = {r["class"]: r["avg_amount"] for r in fraud.mean_amount_by_class(payments).collect()}
    full = {r["class"]: r["avg_amount"] for r in fraud.sampled_class_means(payments, fraction=1.0).collect()}
    assert full.keys() == exact.keys() and all(abs(full[k] - exact[k]) < 1e-6 * abs(exact[k]) for k in exact)
    sampled = fraud.sampled_class_means(payments, fraction=0.1).collect()
    for r in sampled:
        if r["n_sampled"] >= 30:
            assert abs(r["avg_amount"] - exact[r["class"]]) <= 5 * r["std_error"]


def test_approx_distinct_targets_within_bound(spark, sf_dir):
    edges = link_jobs.page_links(spark, sf_dir).collect()

    def host(u):
        rest = u.split("://", 1)[1] if "://" in u else ""
        for ch in "/?#":
            rest = rest.split(ch, 1)[0]
        return rest

    exact = defaultdict(set)
    for r in edges:
        exact[host(r["url"])].add(r["dst"])
    got = {r["src_host"]: r["approx_targets"] for r in link_jobs.approx_distinct_link_targets(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for h, s in exact.items():
        assert abs(got[h] - len(s)) <= max(2, 0.05 * len(s))


def test_heavy_linked_pages(spark, sf_dir):
    edges = link_jobs.page_links(spark, sf_dir).collect()
    counts = defaultdict(int)
    for r in edges:
        counts[r["dst"]] += 1
    e = len(edges)
    got = {r["url"]: r["approx_in_links"] for r in link_jobs.approx_heavy_linked_pages(spark, sf_dir).collect()}
    assert {u for u, c in counts.items() if c >= 0.001 * e} <= set(got)
    assert all(counts[u] >= 0.0009 * e and abs(got[u] - counts[u]) <= 0.0001 * e for u in got)


def test_fraud_report_lines(spark, sf_dir):
    lines = [r["line"] for r in fraud_jobs.fraud_report(spark, sf_dir).orderBy("line_no").collect()]
    means = {r["class"]: r["avg_amount"] for r in fraud_jobs.fraud_mean_amount(spark, sf_dir).collect()}
    ranking = fraud_jobs.fraud_type_ranking(spark, sf_dir).orderBy("position").collect()
    assert lines[0] == lines[4] == lines[6] == lines[-1] == "-" * 77 and lines[5] == ""
    assert lines[2] == f"-мошеннические: {means['fraud_amount']:.2f}"
    assert lines[3] == f"-обычные: {means['normal_amount']:.2f}"
    assert lines[8:-1] == [f"{r['position']}. {r['type']}: {r['fraud_count']} транзакция(-ий)" for r in ranking]

"""Near copies in crowds: groups that are too large to be compared in one task."""

import random

import numpy as np

from payrank.llm import ngram_join


def crowd_texts():
    """Made-up copies of three texts, each with a few words changed, some by many."""
    draw = random.Random(3)
    texts = []
    for base in range(3):
        words = [f"b{base}w{k}" for k in range(120)]
        for k in range(30):
            changed = list(words)
            for place in draw.sample(range(120), draw.choice([0, 1, 1, 2, 4, 6])):
                changed[place] = f"new{k}x{place}"
            texts.append(" ".join(changed))
    return texts


def shingles(text):
    words = text.split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def components(texts, percent):
    sets, component = [shingles(t) for t in texts], list(range(len(texts)))
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = list(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
        if component == before:
            return component


def test_crowds_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    monkeypatch.setattr(ngram_join, "HUBS", 2)
    texts = crowd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(docs).collect()}
    expected = components(texts, 80)
    assert found == dict(enumerate(expected))
    assert 3 < len(set(expected)) < len(texts)


def test_settled_members_meet_only_the_rest(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 10)
    groups = spark.range(1000).selectExpr("0L as leader", "id as class_id", "100L as size")
    crowds = spark.createDataFrame([(0, 100)], "leader long, blocks int")
    for n_rest in (0, 5):
        settled = spark.range(1000 - n_rest).selectExpr("id as class_id", "0L as settled")
        rows = ngram_join._comparisons(groups, crowds, settled).collect()
        # every settled member is sent once for one block of the rest; the rest meets all blocks
        assert len(rows) == (1000 - n_rest + n_rest * 101 if n_rest else 0)


def test_only_members_of_crowds_are_looked_up_to_deal_blocks(spark, monkeypatch):
    plans, stored = [], ngram_join.stored

    def seen(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(ngram_join, "stored", seen)
    groups = spark.range(1000).selectExpr("id % 100 as leader", "id as class_id", "100L as size")
    crowds = spark.createDataFrame([(0, 2)], "leader long, blocks int")
    ngram_join._comparisons(groups, crowds, spark.range(10).selectExpr("id as class_id", "0L as settled"))
    # a plan lists a join before its inputs
    assert 0 < plans[0].index("LeftOuter") < plans[0].index("LeftSemi")


def test_links_to_hubs_match_plain_sets():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 60, n).astype(np.uint64)) for n in (1, 5, 90, 200, 200, 300)]
    linked = ngram_join.links_to_hubs(sets, sets[2:5], 70)
    for a, one in enumerate(sets):
        for b, hub in enumerate(sets[2:5]):
            assert linked[a, b] == (100 * len(np.intersect1d(one, hub)) >= 70 * len(np.union1d(one, hub)))

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payrank.operators import pagerank as pr

# Adjacency with a repeated edge, a self-link, a target-only vertex (D), a vertex
# without in-links (E) and an isolated one (F).
ADJACENCY = {"A": ["B", "B", "C"], "B": ["C"], "C": ["A", "C", "D"], "E": ["A"], "F": []}
EXPECTED = {  # rank after each round, from exact fractions
    1: {"A": 1.566666667, "B": 1.0, "C": 1.85, "D": 0.716666667, "E": 0.433333333, "F": 0.433333333},
    2: {"A": 1.205416667, "B": 1.200694444, "C": 2.130972222, "D": 0.837083333, "E": 0.312916667},
    5: {"A": 1.218492096, "B": 1.033632858, "C": 2.138299706, "D": 0.942926703, "E": 0.333324318},
}
EXPECTED_MASS = [2.0, 1.15, 1.15, 1.229608796, 1.294054012]
EXPECTED_L1 = [2.833333333, 1.204166667, 0.454907407, 0.257780864, 0.115034711]


def exact_pagerank(adjacency, vertices, rounds, d=Fraction(17, 20)):
    """Matrix iteration in exact fractions: the independent oracle."""
    ranks = {v: Fraction(1) for v in vertices}
    n = len(vertices)
    history = []
    for _ in range(rounds):
        mass = sum((ranks[v] for v in vertices if not adjacency.get(v)), Fraction(0))
        inflow = {v: Fraction(0) for v in vertices}
        for u, targets in adjacency.items():
            for t in targets:
                inflow[t] += ranks[u] / len(targets)
        new = {v: (1 - d) + d * inflow[v] + d * mass / n for v in vertices}
        history.append((new, mass, sum(abs(new[v] - ranks[v]) for v in vertices)))
        ranks = new
    return history


def _graph(spark, adjacency, extra=()):
    edges = spark.createDataFrame([(u, v) for u, ts in adjacency.items() for v in ts] or [("x", "x")],
                                  "src string, dst string")
    if not any(adjacency.values()):
        edges = edges.filter(F.lit(False))
    names = sorted(set(adjacency) | {t for ts in adjacency.values() for t in ts} | set(extra))
    vertices = spark.createDataFrame([(v,) for v in names], "url string")
    return edges, vertices, names


def test_small_graph_against_fractions_and_table(spark):
    edges, vertices, names = _graph(spark, ADJACENCY)
    result = pr.pagerank(edges, vertices, iterations=5)
    got = {r["url"]: r["rank"] for r in result.ranks.collect()}
    oracle = exact_pagerank(ADJACENCY, names, 5)
    for v in names:
        assert abs(got[v] - float(oracle[-1][0][v])) < 1e-12
    for v, x in EXPECTED[5].items():
        assert abs(got[v] - x) < 1e-8
    rounds = sorted(result.rounds.collect(), key=lambda r: r["round"])
    assert [r["n_vertices"] for r in rounds] == [6] * 5 and [r["n_dangling"] for r in rounds] == [2] * 5
    assert all(abs(r["dangling_mass"] - m) < 1e-8 for r, m in zip(rounds, EXPECTED_MASS))
    assert all(abs(r["l1_delta"] - m) < 1e-8 for r, m in zip(rounds, EXPECTED_L1))
    assert abs(sum(got.values()) - 6) < 1e-9


def test_single_round_and_zero_rounds(spark):
    edges, vertices, _ = _graph(spark, ADJACENCY)
    one = {r["url"]: r["rank"] for r in pr.pagerank(edges, vertices, iterations=1).ranks.collect()}
    for v, x in EXPECTED[1].items():
        assert abs(one[v] - x) < 1e-8
    zero = pr.pagerank(edges, vertices, iterations=0).ranks.collect()
    assert all(r["rank"] == 1.0 for r in zero) and len(zero) == 6


def test_grouped_graphs_rank_independently(spark):
    edges, vertices, names = _graph(spark, ADJACENCY)
    cycle = {"P": ["Q"], "Q": ["P"]}
    e2, v2, _ = _graph(spark, cycle)
    e = edges.withColumn("g", F.lit("one")).unionByName(e2.withColumn("g", F.lit("two")))
    v = vertices.withColumn("g", F.lit("one")).unionByName(v2.withColumn("g", F.lit("two")))
    iters = spark.createDataFrame([("one", 5), ("two", 3)], "g string, iterations int")
    ranks = pr.pagerank(e, v, keys=("g",), group_iterations=iters).ranks.collect()
    got = {(r["g"], r["url"]): r["rank"] for r in ranks}
    assert abs(got[("two", "P")] - 1.0) < 1e-12 and abs(got[("two", "Q")] - 1.0) < 1e-12
    for name, x in EXPECTED[5].items():
        assert abs(got[("one", name)] - x) < 1e-8


def test_empty_graph(spark):
    edges = spark.createDataFrame([], "src string, dst string")
    vertices = spark.createDataFrame([], "url string")
    assert pr.pagerank(edges, vertices).ranks.count() == 0


def test_converged_ranks_are_a_fixed_point(spark):
    edges, vertices, names = _graph(spark, ADJACENCY)
    result = pr.pagerank(edges, vertices, tolerance=1e-9, max_rounds=200)
    got = {r["url"]: r["rank"] for r in result.ranks.collect()}
    oracle = exact_pagerank(ADJACENCY, names, 120)[-1][0]
    for v in names:
        assert abs(got[v] - float(oracle[v])) / float(oracle[v]) < 1e-6


def test_top_ranked_orders_by_rounded_rank_then_url(spark):
    ranks = spark.createDataFrame([("b", 1.0000000001), ("a", 1.0), ("c", 2.0), ("d", 0.5)], "url string, rank double")
    top = [tuple(r) for r in pr.top_ranked(ranks, k=3).collect()]
    assert [(p, u) for p, u, _ in top] == [(1, "c"), (2, "a"), (3, "b")]


graphs = st.dictionaries(
    st.sampled_from(list("ABCDEFG")), st.lists(st.sampled_from(list("ABCDEFGH")), max_size=4), min_size=1, max_size=6
)


@settings(max_examples=12, deadline=None)
@given(graphs, st.integers(min_value=1, max_value=4))
def test_random_graphs_match_fraction_oracle(spark, adjacency, rounds):
    edges, vertices, names = _graph(spark, adjacency)
    edges = edges.repartition(3)
    got = {r["url"]: r["rank"] for r in pr.pagerank(edges, vertices, iterations=rounds).ranks.collect()}
    oracle = exact_pagerank(adjacency, names, rounds)[-1][0]
    assert set(got) == set(names)
    for v in names:
        assert abs(got[v] - float(oracle[v])) < 1e-9
        assert got[v] >= 0.15 - 1e-12
    assert abs(sum(got.values()) - len(names)) < 1e-9

"""PageRank with a fixed number of rounds and even spreading of dangling mass.

Each round sets ``r'(v) = (1 - d) + d * sum(r(u) / outdeg(u) for u -> v) + d * D / N``
where ``outdeg`` counts repeated edges and self-links, ``D`` is the rank held by
vertices without out-edges and ``N`` the vertex count, all from the previous round.
Ranks start at 1.0 and therefore sum to N.

The graph may hold many independent graphs at once, told apart by ``keys`` (a seed
set, a refresh run): every join and aggregation includes the keys, so all graphs
advance in the same Spark jobs.  Per round, each vertex's own row and the
contributions sent along its in-edges are unioned and aggregated by url, so the
inflow sum and the rank update share one shuffle (contributions combined
map-side).  The weighted edges are built and stored once as a table
bucketed by source; each round's ranks are stored as a table bucketed by url with
the same bucket count, which cuts the lineage and lets the next round join ranks and
edges without moving either: the edge list is never shuffled after it is built.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrank.operators.lineage import bucket_count, bucketed, reliable_checkpoint, union_all


@dataclass
class PageRankResult:
    ranks: DataFrame        # keys + url + rank
    rounds: DataFrame       # keys + round + n_vertices + n_dangling + dangling_mass + l1_delta
    n_rounds: int
    edges: DataFrame        # keys + src + dst + n_links (repeats) + w (their share of src's links)
    previous: DataFrame     # keys + url + rank before the last round
    damping: float


def weighted_graph(
    edge_df: DataFrame, vertex_df: DataFrame, keys: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame, int]:
    """Weighted distinct edges (w = multiplicity / out-degree) and the vertex table
    with a dangling flag, stored as tables bucketed by source and by url, and their
    bucket count (sized from the edge count)."""
    k = list(keys)
    parts = bucket_count(edge_df)
    out = edge_df.groupBy(*k, "src").agg(F.count(F.lit(1)).alias("out_degree"))
    wedges = (
        edge_df.groupBy(*k, "src", "dst")
        .agg(F.count(F.lit(1)).alias("m"))
        .join(out, [*k, "src"])
        .select(*k, "src", "dst", F.col("m").alias("n_links"), (F.col("m") / F.col("out_degree")).alias("w"))
    )
    verts = (
        vertex_df.select(*k, "url")
        .join(out.withColumnRenamed("src", "url"), [*k, "url"], "left")
        .select(*k, "url", F.col("out_degree").isNull().alias("dangling"))
    )
    return (
        bucketed(wedges, [*k, "src"], parts, "pagerank-edges"),
        bucketed(verts, [*k, "url"], parts, "pagerank-vertices"),
        parts,
    )


def _merged_inflow(wedges: DataFrame, ranks: DataFrame, keys: list[str]) -> DataFrame:
    """Each vertex with its previous rank, dangling flag and summed inflow.

    The vertex's own row and the contributions sent along its in-edges are unioned
    and aggregated by url in one shuffle; contributions are combined map-side.
    """
    sent = wedges.join(ranks.select(*keys, F.col("url").alias("src"), "rank"), [*keys, "src"]).select(
        *keys,
        F.col("dst").alias("url"),
        F.lit(None).cast("boolean").alias("dangling"),
        F.lit(None).cast("double").alias("prev_rank"),
        (F.col("rank") * F.col("w")).alias("flow"),
    )
    own = ranks.select(*keys, "url", "dangling", F.col("rank").alias("prev_rank"), F.lit(0.0).alias("flow"))
    return (
        own.unionByName(sent)
        .groupBy(*keys, "url")
        .agg(F.max("dangling").alias("dangling"), F.max("prev_rank").alias("prev_rank"), F.sum("flow").alias("inflow"))
        .filter(F.col("prev_rank").isNotNull())
    )


def _round_stats(ranks: DataFrame, keys: list[str], round_no: int) -> DataFrame:
    return ranks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.count_if("dangling").alias("n_dangling"),
        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("prev_rank"))), F.lit(0.0)).alias("dangling_mass"),
        F.sum(F.abs(F.col("rank") - F.col("prev_rank"))).alias("l1_delta"),
    ).select(*keys, F.lit(round_no).alias("round"), "n_vertices", "n_dangling", "dangling_mass", "l1_delta")


def pagerank(
    edge_df: DataFrame,
    vertex_df: DataFrame,
    iterations: int = 5,
    damping: float = 0.85,
    keys: tuple[str, ...] = (),
    group_iterations: DataFrame | None = None,
    tolerance: float | None = None,
    max_rounds: int = 200,
    persist_round: Callable[[int, DataFrame], DataFrame] | None = None,
    start: tuple[int, DataFrame] | None = None,
) -> PageRankResult:
    """Run PageRank over ``edge_df`` (keys + src + dst) and ``vertex_df`` (keys + url,
    one row per vertex, including vertices without any edge).

    ``group_iterations`` (keys + iterations) gives each graph its own round count;
    a graph past its count keeps its ranks.  ``tolerance`` (ungrouped only) repeats
    rounds until the round's L1 change is at most ``tolerance * N`` or
    ``max_rounds`` is reached.  ``persist_round(k, ranks)`` stores the ranks after
    round k and returns a DataFrame reading them back (default: a reliable
    checkpoint); ``start=(k, ranks)`` resumes after a stored round k.
    """
    k = list(keys)
    wedges, verts, parts = weighted_graph(edge_df, vertex_df, keys)
    # Each round's ranks leave an aggregation by (keys, url), so they are written to
    # their buckets without another shuffle.
    persist = persist_round or (lambda r, df: bucketed(df, [*k, "url"], parts, f"pagerank-ranks-{r}", shuffle=False))
    base = 1.0 - damping

    if k:
        groups = verts.groupBy(*k).agg(F.count(F.lit(1)).alias("n"))
        if group_iterations is not None:
            groups = groups.join(group_iterations.select(*k, "iterations"), k, "left").fillna({"iterations": 0})
        groups = reliable_checkpoint(groups)
        if group_iterations is not None:
            top = groups.agg(F.max("iterations")).first()[0]
            iterations = int(top or 0)
    n_total = None

    if start is not None:
        done, ranks = start
    else:
        done = 0
        ranks = verts.select(*k, "url", "dangling", F.lit(1.0).alias("rank"), F.lit(1.0).alias("prev_rank"))
    stats: list[DataFrame] = []
    scalar_mass = None
    if not k:
        row = ranks.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))).first()
        n_total, scalar_mass = int(row[0]), float(row[1])
    limit = max_rounds if tolerance is not None else iterations
    round_no = done
    while round_no < limit:
        if not k and n_total == 0:
            break
        round_no += 1
        joined = _merged_inflow(wedges, ranks, k)
        flow = F.col("inflow")
        if k:
            mass = ranks.filter("dangling").groupBy(*k).agg(F.sum("rank").alias("mass"))
            g = groups.join(mass, k, "left")
            joined = joined.join(g, k, "left")
            new_rank = F.lit(base) + damping * flow + damping * F.coalesce(F.col("mass"), F.lit(0.0)) / F.col("n")
            if group_iterations is not None:
                new_rank = F.when(F.lit(round_no) <= F.col("iterations"), new_rank).otherwise(F.col("prev_rank"))
        else:
            new_rank = F.lit(base) + damping * flow + F.lit(damping * scalar_mass / n_total)
        ranks = persist(round_no, joined.select(*k, "url", "dangling", new_rank.alias("rank"), "prev_rank"))
        stats.append(_round_stats(ranks, k, round_no))
        if not k:
            row = ranks.agg(
                F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
                F.coalesce(F.sum(F.abs(F.col("rank") - F.col("prev_rank"))), F.lit(0.0)),
            ).first()
            scalar_mass = float(row[0])
            if tolerance is not None and float(row[1]) <= tolerance * n_total:
                break
    rounds = union_all(stats) if stats else _round_stats(ranks, k, 0).filter(F.lit(False))
    previous = ranks.select(*k, "url", F.col("prev_rank").alias("rank"))
    return PageRankResult(ranks.select(*k, "url", "rank"), rounds, round_no, wedges, previous, damping)


def rank_sources(result: PageRankResult, pages: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """What each page with links to one of pages(keys, url) gave it in the last round.

    Returns keys, url, source, n_links and contribution.  Edges and ranks are bucketed
    alike, so they join where they lie; only links to the given pages go on.
    """
    k = list(keys)
    links = result.edges.join(pages.select(*k, F.col("url").alias("dst")), [*k, "dst"], "left_semi")
    return links.join(result.previous.withColumnRenamed("url", "src"), [*k, "src"]).select(
        *k, F.col("dst").alias("url"), F.col("src").alias("source"), "n_links",
        (result.damping * F.col("rank") * F.col("w")).alias("contribution"))


def top_ranked(ranks: DataFrame, keys: tuple[str, ...] = (), k: int = 20) -> DataFrame:
    """The k best vertices per graph by rank rounded to 6 decimals (descending), then
    url (ascending, code points), numbered from 1."""
    order = [F.round("rank", 6).desc(), F.col("url").asc()]
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        return (
            ranks.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= k)
            .select(*keys, F.col("position").cast("int"), "url", "rank")
        )
    top = ranks.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), "url", "rank")

"""The corpus link graph: vertices are every stored URL and every link target; there
is one edge per kept link (repeats and self-links kept)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.functions.text import url_host
from payrank.operators.links import kept_links


def edges(parsed: DataFrame) -> DataFrame:
    """One row per kept link: src (page URL), position, dst."""
    return parsed.select(F.col("url").alias("src"), F.explode(kept_links(parsed)).alias("h")).select(
        "src", F.col("h.link_position").alias("position"), F.col("h.resolved").alias("dst")
    )


def edge_multiplicity(edge_df: DataFrame) -> DataFrame:
    """One row per distinct (src, dst) with its number of edges."""
    return edge_df.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_edges"))


def vertex_table(parsed: DataFrame, edge_df: DataFrame) -> DataFrame:
    """One row per vertex: url, stored, out_degree, in_links.

    Built as one aggregation over three projections (stored pages, sources, targets),
    each combined map-side before the single shuffle on url.
    """
    stored = parsed.select(
        "url", F.lit(True).alias("stored"), F.size(kept_links(parsed)).cast("long").alias("out"),
        F.lit(0).cast("long").alias("inn"),
    )
    targets = edge_df.select(
        F.col("dst").alias("url"), F.lit(False).alias("stored"), F.lit(0).cast("long").alias("out"),
        F.lit(1).cast("long").alias("inn"),
    )
    return stored.unionByName(targets).groupBy("url").agg(
        F.max("stored").alias("stored"), F.sum("out").alias("out_degree"), F.sum("inn").alias("in_links")
    )


def adjacency(parsed: DataFrame, vertices: DataFrame) -> DataFrame:
    """Every vertex with its out-link list (empty for targets that are not stored)."""
    links = parsed.select("url", F.transform(kept_links(parsed), lambda h: h["resolved"]).alias("links"))
    return vertices.select("url").join(links, "url", "left").select(
        "url",
        F.coalesce("links", F.array().cast("array<string>")).alias("links"),
    ).withColumn("out_degree", F.size("links").cast("long"))


def in_degree(vertices: DataFrame, multiplicity: DataFrame) -> DataFrame:
    """In-links and distinct sources of every vertex (0 allowed)."""
    zero = vertices.select("url", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("s"))
    into = multiplicity.select(F.col("dst").alias("url"), F.col("n_edges").alias("n"), F.lit(1).cast("long").alias("s"))
    return zero.unionByName(into).groupBy("url").agg(
        F.sum("n").alias("in_links"), F.sum("s").alias("distinct_sources")
    )


def top_by_in_links(in_deg: DataFrame, k: int = 20) -> DataFrame:
    """The k vertices with the most in-links, ties by url ascending."""
    top = in_deg.orderBy(F.col("in_links").desc(), F.col("url").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("in_links").desc(), F.col("url").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "url", "in_links")


def host_link_counts(edge_df: DataFrame) -> DataFrame:
    """Edges between hosts, repeats and same-host edges counted."""
    return edge_df.groupBy(url_host("src").alias("src_host"), url_host("dst").alias("dst_host")).agg(
        F.count(F.lit(1)).alias("n_edges")
    )


def summary(parsed: DataFrame, vertices: DataFrame, multiplicity: DataFrame) -> DataFrame:
    """One-row size and quality summary, as a single global aggregation over a union."""
    zero = F.lit(0).cast("long")
    cols = ("v", "dangling", "stored", "e", "de", "self", "failed")

    def row(**given):
        return [given.get(c, zero).cast("long").alias(c) for c in cols]

    v = vertices.select(*row(v=F.lit(1), dangling=(F.col("out_degree") == 0).cast("long")))
    e = multiplicity.select(*row(e=F.col("n_edges"), de=F.lit(1),
                                 self=F.when(F.col("src") == F.col("dst"), F.col("n_edges")).otherwise(0)))
    p = parsed.select(*row(stored=F.lit(1), failed=F.col("reason").isNotNull().cast("long")))
    total = v.unionByName(e).unionByName(p).agg(*[F.sum(c).alias(c) for c in cols])
    return total.select(
        F.col("v").alias("n_vertices"), F.col("e").alias("n_edges"), F.col("de").alias("n_distinct_edges"),
        F.col("self").alias("n_self_links"), F.col("dangling").alias("n_dangling"),
        F.col("stored").alias("n_stored"), F.col("failed").alias("n_failed"),
    )


def distinct_targets_by_host(edge_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct link targets per source host (HyperLogLog++ sketches,
    merged map-side)."""
    return edge_df.groupBy(url_host("src").alias("src_host")).agg(
        F.approx_count_distinct("dst", rsd).alias("approx_targets")
    )


def heavy_linked(edge_df: DataFrame, share: float = 0.001) -> DataFrame:
    """Vertices receiving at least ``share`` of all edges.

    The per-target counts are combined map-side and exact, which meets any
    approximate bound; only the edge total comes to the driver.
    """
    total = edge_df.count()
    return (
        edge_df.groupBy(F.col("dst").alias("url"))
        .agg(F.count(F.lit(1)).alias("approx_in_links"))
        .filter(F.col("approx_in_links") >= F.lit(share * total))
    )

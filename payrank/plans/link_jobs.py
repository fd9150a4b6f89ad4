"""Jobs over the stored page corpus (``web_pages``) and its link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.operators import graph, links
from payrank.operators.lineage import materialize, reliable_checkpoint
from payrank.operators.link_changes import link_changes
from payrank.session import scratch_path
from payrank.sources.pages import latest_fetches
from payrank.sources.pages import page_snapshot as latest_page_table
from payrank.sources.pages import write_snapshot
from payrank.sources.tables import read_table


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_page_table(read_table(spark, tables_dir, "web_pages"))


def parsed_snapshot(spark: SparkSession, tables_dir: str, checkpoint: bool = False) -> DataFrame:
    """The latest fetch of every URL, parsed into a failure reason and its hrefs.

    Fetches are parsed where they are read and only then reduced to the latest per
    URL, so the shuffle carries href arrays rather than whole page bodies.
    """
    fetches = read_table(spark, tables_dir, "web_pages")
    parsed = links.parse_pages(fetches, carry=("url", "fetch_id", "status", "fetched_at"))
    latest = latest_fetches(parsed)
    return reliable_checkpoint(latest) if checkpoint else latest


class CorpusGraph:
    """The parsed pages, edges and vertex table of the corpus, materialised once."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.parsed = parsed_snapshot(spark, tables_dir, checkpoint=True)
        self.edges = graph.edges(self.parsed)
        self.vertices = reliable_checkpoint(graph.vertex_table(self.parsed, self.edges))


def page_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored fetch of every URL, written as a table keyed by url."""
    path = scratch_path(spark, "page-snapshot")
    write_snapshot(snapshot(spark, tables_dir), path)
    return spark.read.parquet(path)


PAGE_SNAPSHOT_SQL = """
SELECT url, fetch_id, fetched_at, status, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM web_pages)
WHERE rn = 1
"""


def page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept link of every page: url, position, dst."""
    return links.page_links(parsed_snapshot(spark, tables_dir))


def page_hrefs_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor href of every readable page with its resolution."""
    return links.href_audit(parsed_snapshot(spark, tables_dir))


def page_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links per stored URL in document order, with an error flag."""
    return links.page_adjacency(parsed_snapshot(spark, tables_dir))


def page_fetch_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored URLs whose latest fetch cannot yield links, with the reason."""
    return links.fetch_errors(parsed_snapshot(spark, tables_dir))


def link_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct edges with their multiplicity."""
    return graph.edge_multiplicity(graph.edges(parsed_snapshot(spark, tables_dir)))


def link_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices with stored flag and out-degree."""
    g = CorpusGraph(spark, tables_dir)
    return g.vertices.select("url", "stored", "out_degree")


def link_graph_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex with its out-link list."""
    g = CorpusGraph(spark, tables_dir)
    return graph.adjacency(g.parsed, g.vertices)


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices without out-links."""
    g = CorpusGraph(spark, tables_dir)
    return g.vertices.filter("out_degree = 0").select("url", "stored")


def link_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-links and distinct sources per vertex."""
    g = CorpusGraph(spark, tables_dir)
    return graph.in_degree(g.vertices, graph.edge_multiplicity(g.edges))


def top_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vertices with the most in-links."""
    g = CorpusGraph(spark, tables_dir)
    return graph.top_by_in_links(g.vertices.select("url", "in_links"))


def host_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge counts between source and target hosts."""
    return graph.host_link_counts(graph.edges(parsed_snapshot(spark, tables_dir)))


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row size and quality summary of the corpus graph."""
    g = CorpusGraph(spark, tables_dir)
    return graph.summary(g.parsed, g.vertices, graph.edge_multiplicity(g.edges))


def approx_distinct_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct link targets per source host."""
    return graph.distinct_targets_by_host(graph.edges(parsed_snapshot(spark, tables_dir)))


def approx_heavy_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices receiving at least 0.1% of all links."""
    parsed = parsed_snapshot(spark, tables_dir, checkpoint=True)
    return graph.heavy_linked(graph.edges(parsed))


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links whose target's latest fetch was answered with an error: url, dst, status, n_links."""
    parsed = parsed_snapshot(spark, tables_dir, checkpoint=True)
    broken = parsed.filter(F.col("status") >= links.FAILED_STATUS).select(F.col("url").alias("dst"), "status")
    return links.page_links(parsed).join(broken, "dst").groupBy("url", "dst", "status").agg(
        F.count(F.lit(1)).alias("n_links")).select("url", "dst", "status", "n_links")


def link_changes_between_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that each page gained or lost since its previous successful fetch."""
    fetches = read_table(spark, tables_dir, "web_pages")
    parsed = links.parse_pages(fetches, carry=("url", "fetch_id", "status", "fetched_at"))
    return link_changes(materialize(parsed, "parsed-fetches"))

"""PageRank jobs: over the whole corpus graph, and per seed set over a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.functions.text import url_host
from payrank.operators import crawl, pagerank as pr, word_index
from payrank.operators.lineage import materialize
from payrank.operators.numbering import numbered_within
from payrank.plans.link_jobs import CorpusGraph
from payrank.sources.page_store import page_store
from payrank.sources.pages import latest_fetches
from payrank.sources.tables import read_table, table_path

ITERATIONS = 5
MAX_LEVEL = 2
TOP_K = 20


def corpus_pagerank(spark: SparkSession, tables_dir: str, iterations: int = ITERATIONS, **kw) -> pr.PageRankResult:
    g = CorpusGraph(spark, tables_dir)
    return pr.pagerank(g.edges.select("src", "dst"), g.vertices.select("url"), iterations=iterations, **kw)


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every vertex of the corpus graph after five rounds."""
    return corpus_pagerank(spark, tables_dir).ranks


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after a single round from 1.0 everywhere."""
    return corpus_pagerank(spark, tables_dir, iterations=1).ranks


def pagerank_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-round contributions: sum of 1 / outdeg(u) over in-edges u -> v."""
    g = CorpusGraph(spark, tables_dir)
    e = g.edges.select("src", "dst")
    out = e.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return (
        e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
        .join(out, "src")
        .groupBy(F.col("dst").alias("url"))
        .agg(F.sum(F.col("m") / F.col("out_degree")).alias("inflow"))
    )


def pagerank_dangling_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round 1 to 5: N, dangling vertices and the dangling mass used."""
    return corpus_pagerank(spark, tables_dir).rounds.select(
        F.col("round").cast("int"), "n_vertices", "n_dangling", "dangling_mass"
    )


def pagerank_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round 1 to 5: total absolute rank change."""
    return corpus_pagerank(spark, tables_dir).rounds.select(F.col("round").cast("int"), "l1_delta")


def pagerank_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest-ranked vertices after five rounds."""
    return pr.top_ranked(corpus_pagerank(spark, tables_dir).ranks, k=TOP_K)


def pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks iterated until a round changes them by at most 1e-6 * N in total."""
    return corpus_pagerank(spark, tables_dir, tolerance=1e-6, max_rounds=200).ranks


def link_host_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of web hosts: every page link is one link between their hosts."""
    g = CorpusGraph(spark, tables_dir)
    edges = g.edges.select(url_host("src").alias("src"), url_host("dst").alias("dst"))
    hosts = g.vertices.select(url_host("url").alias("url")).distinct()
    return pr.pagerank(edges, hosts, iterations=ITERATIONS).ranks.withColumnRenamed("url", "host")


def urls_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that stored pages link to but that were never fetched, numbered within
    their host by PageRank.  URLs that differ only after a '#' are one address."""
    address = F.substring_index("url", "#", 1).alias("url")
    fetched = read_table(spark, tables_dir, "web_pages").select(address).distinct()
    ranks = pagerank(spark, tables_dir).groupBy(address).agg(F.sum("rank").alias("rank"))
    missing = ranks.join(fetched, "url", "left_anti").withColumn("host", url_host("url"))
    places = numbered_within(missing, "host", [F.round("rank", 6).desc(), F.asc("url")])
    return places.select("url", "host", "rank", "position")


def word_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search index of the stored pages: for every word, its 20 best pages by PageRank."""
    words = latest_fetches(word_index.page_words(read_table(spark, tables_dir, "web_pages")))
    return word_index.top_pages(words, pagerank(spark, tables_dir), k=TOP_K)


# --- crawls from seed sets ------------------------------------------------------


def seed_crawl(spark: SparkSession, tables_dir: str, max_level: int | None = MAX_LEVEL,
               seeds: DataFrame | None = None) -> crawl.Crawl:
    """A crawl from each set of start URLs; seeds(seed_set, url) defaults to the crawl_seeds table."""
    seeds = seeds if seeds is not None else read_table(spark, tables_dir, "crawl_seeds")
    return crawl.Crawl(seeds, page_store(spark, table_path(tables_dir, "web_pages")), max_level=max_level)


def seed_link_map(spark: SparkSession, tables_dir: str, max_level: int = MAX_LEVEL, seeds: DataFrame | None = None) -> DataFrame:
    """Crawl result per seed set: expanded URL, level, links and error flag."""
    return seed_crawl(spark, tables_dir, max_level, seeds).run(last_links=True).link_map()


def reachable_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages within depth 2 of each seed set with their first level."""
    return seed_crawl(spark, tables_dir).run().levels()


def crawl_frontier_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new URLs one step from each seed set's seeds."""
    return seed_crawl(spark, tables_dir).run().levels().filter("level = 2").select("seed_set", "url")


def reachable_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL reachable from each seed set, with 1 + its fewest hops."""
    return seed_crawl(spark, tables_dir, max_level=None).run().levels()


def crawl_link_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanded pages per seed set with their link lists."""
    return seed_link_map(spark, tables_dir)


def seed_crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seed set, the size of its depth-2 crawl graph."""
    return crawl.coverage(materialize(seed_link_map(spark, tables_dir), "link-map"))


def seed_pagerank(spark: SparkSession, tables_dir: str, seeds: DataFrame | None = None, max_level: int = MAX_LEVEL,
                  iterations: int = ITERATIONS) -> pr.PageRankResult:
    """PageRank of each set of start URLs on the graph crawled from it.

    seeds(seed_set, url) defaults to the crawl_seeds table.
    """
    lm = materialize(seed_link_map(spark, tables_dir, max_level, seeds), "link-map")
    edges, vertices = crawl.crawl_graph(lm)
    return pr.pagerank(edges, vertices, iterations=iterations, keys=("seed_set",))


def seed_rankings(spark: SparkSession, tables_dir: str, iterations: int = ITERATIONS) -> DataFrame:
    """Top 20 per seed set after a depth-2 crawl and five PageRank rounds."""
    return pr.top_ranked(seed_pagerank(spark, tables_dir, iterations=iterations).ranks, keys=("seed_set",), k=TOP_K)


def rank_urls(spark: SparkSession, tables_dir: str, urls: DataFrame, max_level: int = MAX_LEVEL,
              iterations: int = ITERATIONS, k: int = TOP_K) -> DataFrame:
    """The k best pages of the graph crawled from urls(url) to max_level."""
    seeds = urls.select(F.lit("given").alias("seed_set"), "url")
    ranks = seed_pagerank(spark, tables_dir, seeds, max_level, iterations).ranks
    return pr.top_ranked(ranks, keys=("seed_set",), k=k).drop("seed_set")


def rank_given_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 of one deeper crawl from the URLs of all seed sets together."""
    return rank_urls(spark, tables_dir, read_table(spark, tables_dir, "crawl_seeds"), max_level=3, iterations=10)


def seed_rank_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rank change of each seed set's graph in each of five rounds."""
    rounds = seed_pagerank(spark, tables_dir).rounds
    delta = F.when(F.col("l1_delta") < 1e-9, 0.0).otherwise(F.col("l1_delta"))
    return rounds.select("seed_set", F.col("round").cast("int").alias("round"), delta.alias("l1_delta"))


def ranking_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each seed set's top 20: the pages whose links gave a page its rank, and how much."""
    found = seed_pagerank(spark, tables_dir)
    top = materialize(pr.top_ranked(found.ranks, keys=("seed_set",), k=TOP_K), "top-pages")
    return pr.rank_sources(found, top, keys=("seed_set",))


def rank_from_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each seed set: crawl to depth 2, rank five rounds, keep the top 20."""
    return seed_rankings(spark, tables_dir)

"""Breadth-first crawl over stored pages, level by level.

Seeds are level 1.  Every URL at level L is expanded: its links come from its stored
page (none when the page is not stored or failed; it is still expanded), and each
target without a level gets level L + 1.  A URL keeps the smallest level it reaches.

A level looks up the bodies of its own pages and parses those alone, so the work follows
what the seeds reach, not what is stored.  The URLs reached and the pages parsed are
kept in two bucketed tables that grow level by level: each level moves only its own
rows, and its plan is as long as that of the first one.  What is joined with a table is dealt
to as many partitions as the table has buckets, so that the table itself never moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.operators.lineage import GrowingTable
from payrank.operators.links import page_adjacency
from payrank.sources.page_store import PageStore


class Crawl:
    """A crawl from each group's seeds: groups + url (+ ``limit_col``, ``as_of``).

    ``max_level`` ends it; ``limit_col`` gives each group its own last level instead, and
    with neither it goes on until no new URL appears.  ``as_of`` names a column with the
    day whose stored pages a group sees (default: the latest pages)."""

    def __init__(self, seeds: DataFrame, store: PageStore, groups: tuple[str, ...] = ("seed_set",),
                 max_level: int | None = 2, limit_col: str | None = None, as_of: str | None = None):
        self.store, self.groups, self.as_of, self.limit_col = store, list(groups), as_of, limit_col
        self.ids = [*groups, *[c for c in (limit_col, as_of) if c]]
        spark = seeds.sparkSession
        self.reached = GrowingTable(spark, "crawl-reached", [*groups, "url"], store.buckets)
        self.parsed = GrowingTable(spark, "crawl-parsed", ["fetch_id"], store.buckets)
        self.level, self.max_level = 1, max_level
        first = seeds.select(*self.ids, "url").distinct()
        if limit_col:
            self.max_level = first.agg(F.max(limit_col)).first()[0] or 0
            first = first.filter(F.col(limit_col) >= 1)
        elif max_level is not None and max_level < 1:
            first = first.filter(F.lit(False))
        self.reached.add(store.find(first, as_of), 1)
        self.parsed.add(self._pages_to_parse(1).limit(0), 0)

    def _pages_to_parse(self, level: int) -> DataFrame:
        """Links of the level's stored pages that no earlier level has parsed."""
        wanted = self.reached.rows(level).filter("fetch_id IS NOT NULL").select("url", "fetch_id").distinct()
        if level > 1:
            wanted = wanted.repartition(self.store.buckets, "fetch_id").join(self.parsed.rows().select("fetch_id"), "fetch_id", "left_anti")
        return page_adjacency(self.store.parse(wanted), keys=("fetch_id",))

    def _new_urls(self, level: int) -> DataFrame:
        """Targets of the level's pages that have no level yet."""
        frontier = self.reached.rows(level)
        if self.limit_col:
            frontier = frontier.filter(F.col(self.limit_col) > level)
        links = self.parsed.rows().select("fetch_id", "links")
        frontier = frontier.repartition(self.store.buckets, "fetch_id")
        targets = frontier.join(links, "fetch_id").select(*self.ids, F.explode("links").alias("url")).distinct()
        targets = targets.repartition(self.store.buckets, *self.groups, "url")
        return targets.join(self.reached.rows().select(*self.groups, "url"), [*self.groups, "url"], "left_anti")

    def run(self, last_links: bool = False) -> Crawl:
        """Crawl to the end; ``last_links`` also parses the pages of the last level, which
        have links of their own but are not followed."""
        while self.max_level is None or self.level < self.max_level:
            self.parsed.add(self._pages_to_parse(self.level), self.level)
            self.reached.add(self.store.find(self._new_urls(self.level), self.as_of), self.level + 1)
            if self.reached.rows(self.level + 1).isEmpty():
                return self
            self.level += 1
        if last_links:
            self.parsed.add(self._pages_to_parse(self.level), self.level)
        return self

    def levels(self) -> DataFrame:
        """groups + url + level of every URL reached."""
        return self.reached.rows().select(*self.groups, "url", F.col("step").alias("level"))

    def link_map(self) -> DataFrame:
        """Each expanded URL with its link list (empty when none) and an error flag (true
        when the URL has no stored page or its page failed)."""
        return self.reached.rows().join(self.parsed.rows().drop("step"), "fetch_id", "left").select(
            *self.groups, "url", F.col("step").alias("level"),
            F.coalesce("links", F.array().cast("array<string>")).alias("links"),
            F.coalesce("error", F.lit(True)).alias("error"),
        )


def crawl_graph(link_map_df: DataFrame, groups: tuple[str, ...] = ("seed_set",)) -> tuple[DataFrame, DataFrame]:
    """Edges (one per link entry, repeats kept) and vertices (expanded URLs and all
    their links) of each group's crawl."""
    g = list(groups)
    edges = link_map_df.select(*g, F.col("url").alias("src"), F.explode("links").alias("dst"))
    vertices = link_map_df.select(*g, "url").unionByName(edges.select(*g, F.col("dst").alias("url"))).distinct()
    return edges, vertices


def coverage(link_map_df: DataFrame, groups: tuple[str, ...] = ("seed_set",)) -> DataFrame:
    """Per group: expanded pages, errors, edges, vertices and dangling vertices."""
    g = list(groups)
    sizes = link_map_df.groupBy(*g).agg(
        F.count(F.lit(1)).alias("expanded"),
        F.count_if("error").alias("errors"),
        F.sum(F.size("links")).cast("long").alias("edges"),
    )
    with_links = link_map_df.select(*g, "url", (F.size("links") > 0).alias("has_links"))
    targets = link_map_df.select(*g, F.explode("links").alias("url"), F.lit(False).alias("has_links"))
    verts = with_links.unionByName(targets).groupBy(*g, "url").agg(F.max("has_links").alias("has_links"))
    counts = verts.groupBy(*g).agg(
        F.count(F.lit(1)).alias("vertices"), F.count_if(~F.col("has_links")).alias("dangling")
    )
    return sizes.join(counts, g).select(*g, "expanded", "errors", "edges", "vertices", "dangling")

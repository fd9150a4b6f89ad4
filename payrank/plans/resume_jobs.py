"""Corpus PageRank that survives a stop: ranks and the round number are saved after
every round, and a new start continues from the last saved round."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from payrank.operators import files, pagerank as pr
from payrank.plans.link_jobs import CorpusGraph
from payrank.plans.rank_jobs import ITERATIONS
from payrank.session import state_path
from payrank.sources.tables import table_path

_ROUND = re.compile(r"round=(\d+)$")


def last_saved_round(spark: SparkSession, state_dir: str, iterations: int) -> int:
    """The highest round whose ranks were saved completely (0 when none)."""
    best = 0
    for folder in files.list_dirs(spark, state_dir):
        m = _ROUND.search(folder.rstrip("/"))
        if m and files.exists(spark, f"{folder}/_SUCCESS"):
            k = int(m.group(1))
            if k <= iterations:
                best = max(best, k)
    return best


def state_of(spark: SparkSession, tables_dir: str, state_dir: str) -> str:
    """The sub-folder of ``state_dir`` for the pages as they are now: rounds saved for
    other pages are neither continued nor touched."""
    pages = files.fingerprint(spark, table_path(tables_dir, "web_pages"))
    return f"{state_dir.rstrip('/')}/pages-{pages[2][:16]}"


def resumable_pagerank(spark: SparkSession, tables_dir: str, state_dir: str,
                       iterations: int = ITERATIONS, stop_after: int | None = None) -> DataFrame:
    """Five-round corpus PageRank saving each round under ``state_dir``.

    A later call with the same folder and unchanged pages continues after the last saved
    round; when all rounds are saved it only reads them.  ``stop_after`` ends the run
    after that round, as a stop would.
    """
    state = state_of(spark, tables_dir, state_dir)
    limit = iterations if stop_after is None else min(iterations, stop_after)
    done = last_saved_round(spark, state, iterations)
    start = None
    if done:
        saved = spark.read.parquet(f"{state}/round={done:04d}")
        if done >= limit:
            return saved.select("url", "rank")
        start = (done, saved)

    def save(k: int, ranks: DataFrame) -> DataFrame:
        # Committed by a move; the remnant of an interrupted save is set aside.
        path = f"{state}/round={k:04d}"
        files.commit_folder(spark, path, lambda p: ranks.write.parquet(p))
        return spark.read.parquet(path)

    g = CorpusGraph(spark, tables_dir)
    return pr.pagerank(g.edges.select("src", "dst"), g.vertices.select("url"), iterations=limit,
                       persist_round=save, start=start).ranks


def pagerank_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-round corpus PageRank that continues where an earlier call stopped."""
    return resumable_pagerank(spark, tables_dir, state_path(spark, "pagerank-state", tables_dir))

"""Stored page fetches and the latest-fetch snapshot the link jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ("url", "fetch_id", "fetched_at", "status", "html")


def latest_fetches(fetches: DataFrame, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """The fetch with the greatest fetched_at, then greatest fetch_id, per key.

    ``row_number() = 1`` lets Spark insert a partial per-partition group limit before
    the shuffle, so a URL fetched many times is reduced map-side.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return fetches.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def page_snapshot(web_pages: DataFrame) -> DataFrame:
    """One row per distinct URL: fetch_id, fetched_at, status and html of its latest fetch."""
    return latest_fetches(web_pages.select(*SNAPSHOT_COLUMNS))


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write the snapshot as a table clustered by url."""
    snapshot.repartition("url").sortWithinPartitions("url").write.mode("errorifexists").parquet(path)

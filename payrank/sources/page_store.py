"""Page bodies kept by URL, so that a job reads only the pages it reaches.

The store holds each URL's last fetch of every day, bucketed by URL, with the days for which it
is the answer: from its own day until the day of the next one.  The latest page of a URL is
the fetch without an end.  Lookups move the URLs asked for to the buckets, never the
bodies, and only the pages found are parsed.  They are dealt to exactly as many partitions as there
are buckets: Spark would otherwise move both sides when the session shuffles to more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from payrank.operators import files, links
from payrank.operators.lineage import attach_buckets, bucketed_folder
from payrank.session import state_path
from payrank.sources.pages import latest_fetches

#: Bytes of stored fetches per bucket.
BUCKET_BYTES = 256 << 20


@dataclass(frozen=True)
class PageStore:
    pages: DataFrame    # url, fetch_id, status, html, day, until
    buckets: int

    def find(self, wanted: DataFrame, as_of: str | None = None) -> DataFrame:
        """``wanted`` (with a url) plus the fetch_id of its page, NULL where none is stored.

        ``as_of`` names a date column of ``wanted``: the page is then the last one fetched
        by the end of that day."""
        index = self.pages.select("url", "fetch_id", "day", "until")
        wanted = wanted.repartition(self.buckets, "url")
        if as_of is None:
            return wanted.join(index.filter("until IS NULL").drop("day", "until"), "url", "left")
        day = F.col(f"w.{as_of}")
        same = (F.col("w.url") == F.col("i.url")) & (day >= F.col("i.day")) & (F.col("i.until").isNull() | (day < F.col("i.until")))
        return wanted.alias("w").join(index.alias("i"), same, "left").select("w.*", "i.fetch_id")

    def parse(self, wanted: DataFrame) -> DataFrame:
        """The parsed pages of ``wanted`` (url, fetch_id): see ``links.parse_pages``."""
        # One row per URL: the join needs the URL alone, by which the bodies already lie.
        asked = wanted.repartition(self.buckets, "url").groupBy("url").agg(F.collect_set("fetch_id").alias("asked"))
        found = self.pages.join(asked, "url").filter(F.array_contains("asked", F.col("fetch_id")))
        return links.parse_in_place(found)


def daily_pages(fetches: DataFrame) -> DataFrame:
    """Each URL's last fetch of every day, with the first later day that has one (NULL: none).

    A URL fetched many times is reduced before it moves, to one row per day."""
    daily = latest_fetches(fetches.select("url", "fetch_id", "fetched_at", "status", "html", F.to_date("fetched_at").alias("day")),
                           keys=("url", "day"))
    return daily.drop("fetched_at").withColumn("until", F.lead("day").over(Window.partitionBy("url").orderBy("day")))


def page_store(spark: SparkSession, path: str) -> PageStore:
    """The store of the fetches at ``path``: built on the first call, found again by later
    ones, and built anew once the files at ``path`` have changed."""
    source = files.fingerprint(spark, path)
    buckets = max(spark.sparkContext.defaultParallelism, -(-source[1] // BUCKET_BYTES))
    folder = f"{state_path(spark, 'page-store', source, buckets)}/pages"
    fetches = spark.read.parquet(path)
    files.commit_folder(spark, folder, lambda p: bucketed_folder(daily_pages(fetches), ["url"], buckets, p))
    schema = StructType([*[fetches.schema[c] for c in ("url", "fetch_id", "status", "html")],
                         StructField("day", DateType()), StructField("until", DateType())])
    return PageStore(attach_buckets(spark, folder, schema, ["url"], buckets), buckets)

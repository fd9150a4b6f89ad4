"""A search index over stored pages: which pages hold a word, the best first."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrank.operators.links import FAILED_STATUS, few_at_a_time, few_pages
from payrank.session import ship_package

#: A word: letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def distinct_words(text: Column | str) -> Column:
    """The distinct words of a text in lower case; accents stay."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def page_texts(batches: Iterator[pa.RecordBatch], carry: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """The carry columns and the visible text of each page."""
    from payrank.functions.html_text import page_text

    for batch in (b.slice(part.start, part.stop - part.start) for b in few_pages(batches) for part in few_at_a_time(b["html"].to_pylist())):
        texts = [None if html is None else page_text(html) for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in carry), pa.array(texts, pa.string())], [*carry, "text"])


def page_words(fetches: DataFrame, carry: tuple[str, ...] = ("url", "fetch_id", "fetched_at")) -> DataFrame:
    """The carry columns and words, the distinct words of each fetch's visible text.

    Pages are read where they lie, so that later shuffles move words and no page bodies.
    Fetches that failed or have no body have no words.
    """
    ship_package(fetches.sparkSession)
    readable = F.when(F.coalesce(F.col("status") < FAILED_STATUS, F.lit(True)), F.col("html"))
    fields = ", ".join(f"{fetches.schema[c].name} {fetches.schema[c].dataType.simpleString()}" for c in carry)
    texts = fetches.select(*carry, readable.alias("html")).mapInArrow(lambda batches: page_texts(batches, carry), f"{fields}, text string")
    return texts.select(*carry, F.coalesce(distinct_words("text"), F.array().cast("array<string>")).alias("words"))


def top_pages(pages: DataFrame, ranks: DataFrame, k: int = 20) -> DataFrame:
    """word, position, url and rank of the k best of pages(url, words) for every word.

    Ranks(url, rank) are compared at 6 decimals, then URLs in code-point order.  Spark
    keeps only k pages per word in each partition before the shuffle by word, so a word
    that stands on every page moves no more rows than k per partition.
    """
    best_first = Window.partitionBy("word").orderBy(F.round("rank", 6).desc(), F.asc("url"))
    held = pages.join(ranks, "url").select(F.explode("words").alias("word"), "url", "rank")
    return held.withColumn("position", F.row_number().over(best_first)).filter(F.col("position") <= k).select(
        "word", F.col("position").cast("int").alias("position"), "url", "rank")

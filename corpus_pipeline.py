"""From raw documents to packed training sequences.

Stages run in order; each works on all documents that the one before kept, and its
result is written as a table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.llm.exact_dedup import find_copies
from payrank.llm.mixing import mix, word_count
from payrank.llm.ngram_join import near_duplicates
from payrank.llm.packing import packed_documents
from payrank.llm.quality_rules import judge_quality
from payrank.llm.stored import stored


def _row() -> Column:
    """Names a row by its id and text.

    Rows without an id, or with one id but different texts, are thus judged one by one.
    Rows that are equal in both share every decision.
    """
    return F.xxhash64("doc_id", "text")


def _by_row(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _row())


def _new_column(docs: DataFrame) -> str:
    """A name longer than those of all columns, hence none of them."""
    return "n" * (1 + max(map(len, docs.columns)))


def _only(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents that rows name."""
    row = _new_column(docs)
    return docs.join(rows.select(F.col("doc_id").alias(row)), _row() == F.col(row), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _only(docs, judge_quality(_by_row(docs)).filter("kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of equal texts, one with the most characters."""
    row = _new_column(docs)
    return _only(docs, find_copies(_by_row(docs)).filter("kept")).withColumn(row, _row()).dropDuplicates([row]).drop(row)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return _only(docs, near_duplicates(_by_row(docs)).filter("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each document as often as its source's target asks, or not at all."""
    row = _new_column(docs)
    copies = f"{row}_copies"
    sized = stored(_by_row(docs).select("doc_id", "source", "lang", word_count().alias("size")), "document-sizes")
    taken = mix(sized).groupBy(F.col("doc_id").alias(row)).agg(F.max("copies").alias(copies)).filter(F.col(copies) > 0)
    return docs.join(taken, _row() == F.col(row)).withColumn(
        row, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies)))).drop(row, copies)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the mix into sequences of at most 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

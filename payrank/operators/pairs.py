"""Reduce stages of the key/value jobs: parsed ``key<TAB>value`` pairs in, results out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrank.functions.amounts import FRAUD_CLASS, NORMAL_CLASS, parse_decimal, parse_whole
from payrank.functions.text import shortest_decimal
from payrank.operators.fraud import number_by_count
from payrank.operators.lineage import materialize

TYPE_PREFIX = "fraud_type_"


def amount_values(pairs: DataFrame) -> DataFrame:
    """Numeric values of the two class keys (exact key text), unparsable values dropped."""
    return (
        pairs.filter(F.col("key").isin(FRAUD_CLASS, NORMAL_CLASS))
        .select("key", parse_decimal("value").alias("value"))
        .filter(F.col("value").isNotNull())
    )


def amount_means(pairs: DataFrame) -> DataFrame:
    """Mean value per class key."""
    return amount_values(pairs).groupBy("key").agg(F.avg("value").alias("avg_value"), F.count("value").alias("n_values"))


def sorted_values(pairs: DataFrame) -> DataFrame:
    """Every numeric value of every key with its 1-based position in ascending order.

    Keys and values are sorted across the cluster by range, ties dealt out by line_id, so
    a frequent key spreads over many tasks.  Positions add the rows that a key has in
    earlier partitions to the place in its own.
    """
    numbers = pairs.select("key", parse_decimal("value").alias("value"), "line_id").filter("value is not null")
    placed = materialize(numbers.sort("key", "value", "line_id").select(
        "key", "value", F.monotonically_increasing_id().alias("place")), "sorted-pair-values")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("key", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("key").orderBy("part")) - F.col("n")
    return placed.join(parts.withColumn("earlier", earlier), ["key", "part"]).select(
        "key", (F.col("place") - F.col("first") + F.col("earlier") + 1).alias("position"), "value")


def amount_value_groups(pairs: DataFrame) -> DataFrame:
    """One row per class key with all its values in one ascending array.

    The array holds every value of the key, so its size grows with the input; use
    ``sorted_values`` when the result need not be a single row per key.
    """
    return amount_values(pairs).groupBy("key").agg(
        F.count("value").alias("n_values"), F.sort_array(F.collect_list("value")).alias("values")
    )


def type_counts(pairs: DataFrame) -> DataFrame:
    """Summed whole-number counts per 'fraud_type_' key, ranked."""
    counts = (
        pairs.filter(F.col("key").startswith(TYPE_PREFIX))
        .select(F.col("key").substr(len(TYPE_PREFIX) + 1, 1 << 30).alias("type"), parse_whole("value").alias("n"))
        .filter(F.col("n").isNotNull())
        .groupBy("type")
        .agg(F.sum("n").alias("fraud_count"))
    )
    return number_by_count(counts, "fraud_count", "type").select(F.col("position").cast("int"), "type", "fraud_count")


def reverse_text_order(lines: DataFrame) -> DataFrame:
    """Number lines from 1 in descending code-point order of the text."""
    w = Window.orderBy(F.col("line").desc())
    return lines.select(F.row_number().over(w).cast("int").alias("position"), "line")


def type_count_lines(pairs: DataFrame) -> DataFrame:
    """Final ranking output: 'TYPE<TAB>COUNT' lines in reverse text order."""
    counts = type_counts(pairs)
    return reverse_text_order(counts.select(F.concat("type", F.lit("\t"), F.col("fraud_count").cast("string")).alias("line")))


def amount_mean_lines(pairs: DataFrame) -> DataFrame:
    """Final means output: 'KEY<TAB>MEAN' lines in reverse text order."""
    means = amount_means(pairs)
    return reverse_text_order(means.select(F.concat("key", F.lit("\t"), shortest_decimal("avg_value")).alias("line")))


def write_ordered_lines(lines: DataFrame, path: str) -> None:
    """Write a bounded set of numbered lines as one text file, in position order."""
    lines.coalesce(1).sortWithinPartitions("position").select("line").write.mode("errorifexists").text(path)

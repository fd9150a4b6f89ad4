"""Row numbers along one global order, without a single task that sorts everything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrank.operators.lineage import materialize


def numbered(rows: DataFrame, order: list[Column], name: str = "number") -> DataFrame:
    """Rows with a number from 0, gapless along the order; equal rows get any order.

    Ranges of the order are sorted apart and stored, so the numbers stay the same when
    lost work is repeated; a range's first number is the size of all ranges before it.
    """
    sort = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # the id holds the range in its upper bits, the place in the range in the lower 33
    sort = materialize(sort.withColumn("_place", F.monotonically_increasing_id()), "in-order")
    part = F.shiftright("_place", 33)
    sizes = sort.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")  # one row per range
    first = sizes.select("_part", before.alias("_first"))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return sort.withColumn("_part", part).join(first, "_part").withColumn(name, F.col("_first") + place).drop(
        "_part", "_first", "_place")


def numbered_within(rows: DataFrame, group: str, order: list[Column], name: str = "position") -> DataFrame:
    """Rows with a number from 1 within their group, however large one group is."""
    all_rows = materialize(numbered(rows, [F.asc(group), *order], "_number"), "numbered")
    first = all_rows.groupBy(group).agg(F.min("_number").alias("_start"))
    return all_rows.join(first, group).withColumn(name, F.col("_number") - F.col("_start") + 1).drop("_number", "_start")

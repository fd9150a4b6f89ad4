"""What had happened before: sums over the earlier events of a key, for many moments at once.

One key may own most of all events, so its history is never read as one group.  Time
is cut into tiles.  A span that ends at a moment covers the end of one tile, whole tiles, and the
start of another; whole tiles are summed from one total each, and only the two tiles at
its ends look at single events.  All sums add up parts and subtract nothing, so small amounts
survive next to large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000


def sums_before(
    events: DataFrame, moments: DataFrame, keys: list[str], sums: list[str], span: int | None = None, tile: int = MINUTE
) -> DataFrame:
    """For each of ``moments`` (id, keys, at), the summed ``sums`` columns of ``events`` (keys,
    at, sums) with the same keys in the ``span`` before it: from at - span, up to but not at it.

    Times are whole microseconds, and ``span`` is a multiple of ``tile``; without one the
    whole past counts.  Returns one row per id, with zeros where nothing happened or a key is NULL.
    """
    nothing = [F.lit(0).cast(events.schema[c].dataType).alias(c) for c in sums]
    known = " AND ".join(f"`{k}` IS NOT NULL" for k in keys)
    here = moments.filter(known)
    rows = events.filter(known).select(
        *keys, "at", *sums, F.lit(None).cast(moments.schema["id"].dataType).alias("id"), F.lit("event").alias("part"))
    rows = rows.unionByName(here.select(*keys, "at", *nothing, "id", F.lit("start of tile").alias("part")))
    if span is not None:
        rows = rows.unionByName(here.select(*keys, (F.col("at") - span).alias("at"), *nothing, "id", F.lit("end of tile").alias("part")))
    rows = rows.withColumn("tile", F.floor(F.col("at") / tile))

    totals = rows.filter("part <> 'end of tile'").groupBy(*keys, "tile").agg(*[F.sum(c).alias(c) for c in sums])
    first = Window.unboundedPreceding if span is None else 1 - span // tile
    whole = Window.partitionBy(*keys).orderBy("tile").rangeBetween(first, -1)
    totals = totals.select(*keys, "tile", *[F.sum(c).over(whole).alias(f"whole_{c}") for c in sums])

    in_tile = Window.partitionBy(*keys, "tile")
    before = in_tile.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    since = in_tile.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.col("part") == "start of tile"
    ends = [F.when(starts, F.sum(c).over(before)).otherwise(F.sum(c).over(since)).alias(c) for c in sums]
    parts = rows.select(*keys, "tile", "id", "part", *ends).filter("part <> 'event'")
    parts = parts.join(totals, [*keys, "tile"], "left").select("id", *[
        (F.coalesce(c, F.lit(0)) + F.when(starts, F.coalesce(f"whole_{c}", F.lit(0))).otherwise(0)).alias(c) for c in sums])
    unknown = moments.filter(f"NOT ({known})").select("id", *nothing)
    return parts.unionByName(unknown).groupBy("id").agg(*[F.sum(c).alias(c) for c in sums])


"""Cutting lineage of iterative jobs with reliable checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payrank.session import checkpoint_root, scratch_path


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and return a
    DataFrame that reads it back, with the lineage cut and the partitioning kept."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder beside the session's
    checkpoints and return a DataFrame reading it.

    Used for loop state such as per-round ranks: like a checkpoint it cuts the
    lineage and survives executor loss, and unlike a checkpoint the table's size
    estimate comes from its files, so estimates do not compound from round to round.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bucketed(df: DataFrame, columns: list[str], buckets: int, label: str, shuffle: bool = True) -> DataFrame:
    """Write ``df`` as a table bucketed by ``columns`` in a new folder beside the
    checkpoints and return the table.

    Two such tables with the same bucket count join on their bucket columns without
    an exchange on either side, so loop state can be joined with a large invariant
    (an edge list) round after round without moving the invariant.  Size estimates
    come from the files.  ``shuffle=False`` skips the repartition when ``df`` is
    already hash-partitioned by ``columns``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    name = f"payrank_{label.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    source = df.repartition(buckets, *columns) if shuffle else df
    source.write.bucketBy(buckets, *columns).option("path", path).saveAsTable(name)
    return spark.table(name)


def bucketed_folder(df: DataFrame, columns: list[str], buckets: int, path: str) -> None:
    """Write ``df`` to a new folder as the files of a table bucketed by ``columns``."""
    name = f"payrank_written_{uuid.uuid4().hex[:12]}"
    df.repartition(buckets, *columns).write.bucketBy(buckets, *columns).option("path", path).saveAsTable(name)
    # The table only served to write its files; they stay where they are.
    df.sparkSession.sql(f"DROP TABLE {name}")


def attach_buckets(spark: SparkSession, path: str, schema: StructType, columns: list[str], buckets: int,
                   partition: str | None = None) -> DataFrame:
    """The table whose files `bucketed_folder` wrote at ``path``, with its buckets known
    again, also in a later session.  ``partition`` names a column kept in sub-folders."""
    name = f"payrank_attached_{uuid.uuid4().hex[:12]}"
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    by = ", ".join(f"`{c}`" for c in columns)
    parts = f"PARTITIONED BY (`{partition}`)" if partition else ""
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet {parts} CLUSTERED BY ({by}) INTO {buckets} BUCKETS "
              f"LOCATION '{location}'")
    if partition:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


class GrowingTable:
    """Loop state that grows by one partition per step, bucketed by fixed columns.

    A step appends its rows and moves nothing that is already there; a reader sees one table
    however many steps it took, so plans stay as short as in the first step."""

    def __init__(self, spark: SparkSession, label: str, columns: list[str], buckets: int):
        self.spark, self.columns, self.buckets = spark, columns, buckets
        self.path = scratch_path(spark, label)
        self.name = f"payrank_{label.replace('-', '_')}_{uuid.uuid4().hex[:12]}"

    def add(self, rows: DataFrame, step: int) -> None:
        (
            rows.withColumn("step", F.lit(step))
            .repartition(self.buckets, *self.columns)
            .write.mode("append").format("parquet").partitionBy("step").bucketBy(self.buckets, *self.columns)
            .option("path", self.path).saveAsTable(self.name)
        )
        self.spark.catalog.refreshTable(self.name)

    def rows(self, step: int | None = None) -> DataFrame:
        table = self.spark.table(self.name)
        return table if step is None else table.filter(F.col("step") == step)


# Rows of loop state per bucket that keep a bucket's task around a minute of work.
ROWS_PER_BUCKET = 1_000_000


def bucket_count(df: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for a table of ``df``'s size: one per ``rows_per_bucket`` rows, and at
    least one per core of the cluster."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_bucket))

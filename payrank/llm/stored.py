"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payrank.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as a table beside the session's checkpoints and read it back.

    Later steps then start from the files: they survive lost executors, and neither
    recompute what came before nor let the optimizer inline it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

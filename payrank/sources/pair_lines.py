"""Key/value text lines written by a map stage: ``key<TAB>value``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.functions.text import strip_ws


def parse_pairs(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Strip each line of surrounding white space and split it at its first tab.

    Lines with no tab left give nothing.  The key may be empty or hold spaces; the
    value is everything after the first tab, further tabs included.
    """
    parts = F.split(strip_ws(line_col), "\t", 2)
    return (
        lines.select(*keep, parts.alias("parts"))
        .filter(F.size("parts") == 2)
        .select(*keep, F.get("parts", 0).alias("key"), F.get("parts", 1).alias("value"))
    )


def read_pair_text(spark, path: str) -> DataFrame:
    """Key/value text files (as written by ``write_pair_text``) parsed into key and value."""
    return parse_pairs(spark.read.text(path), line_col="value", keep=())


def write_pair_text(pairs: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write one ``key<TAB>value`` line per row as text files."""
    pairs.select(F.concat_ws("\t", key, value).alias("value")).write.mode("errorifexists").text(path)

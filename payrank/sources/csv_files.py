"""CSV files with a header, written and read by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Quotes are doubled inside quoted fields, which may span lines; null is an empty field
# and an empty text a quoted one; text keeps its outer white space.
OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True, "emptyValue": '""', "nullValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "encoding": "UTF-8",
}

#: Stands for a quoted empty field while reading, which would otherwise turn into null.
EMPTY = "\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Write df as CSV files into a new folder."""
    df.write.options(**OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or a folder of them; a file's fields follow the schema's order."""
    rows = spark.read.schema(schema).options(**OPTIONS | {"emptyValue": EMPTY}).csv(path)
    texts = [f.name for f in schema if isinstance(f.dataType, StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in texts})

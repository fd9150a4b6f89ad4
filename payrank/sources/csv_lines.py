"""Landed payment CSV files, stored one physical line per row, parsed by each file's
own header.

Line 1 of a file is its header: stripped, then split at every comma into names.
Later lines are stripped of surrounding white space (CR included); lines left empty
are blank and skipped.  The rest is one CSV record (commas, double-quote quoting,
doubled quotes) matched to the names by position: missing trailing fields are NULL,
extra ones are ignored, and when a name repeats its last field wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.functions.text import strip_ws

# One CSV field: a double-quoted run (with doubled quotes inside) or a run without
# commas, led by a comma.  The record is searched with a comma put in front, so
# every field match is non-empty and a leading empty field is not skipped.
# Possessive repeats keep long fields off the regex stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record, with quoting undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))

    def unquote(f: Column) -> Column:
        inner = f.substr(F.lit(2), F.length(f) - 2)
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def field(names: Column, fields: Column, name: str) -> Column:
    """The field under header ``name`` (its last occurrence), NULL when the header
    lacks it or the record is too short."""
    from_end = F.array_position(F.reverse(names), F.lit(name))
    index = F.size(names) - from_end + 1
    return F.when(from_end > 0, F.try_element_at(fields, index.cast("int")))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: file_name and its header names."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_name", F.split(strip_ws("line"), ",", -1).alias("names")
    )


def later_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header, stripped, with a blank flag."""
    return (
        lines.filter(F.col("line_no") > 1)
        .select("file_name", "line_no", "line_id", strip_ws("line").alias("record"))
        .withColumn("blank", F.col("record") == "")
    )


def headerless_records(lines: DataFrame) -> DataFrame:
    """Data lines of files whose header line is missing; `parse_records` cannot name
    their fields, so a loader should keep them aside until the header arrives."""
    return later_lines(lines).filter(~F.col("blank")).join(file_headers(lines), "file_name", "left_anti")


def parse_records(lines: DataFrame, columns: tuple[str, ...] = ("type", "amount", "isFraud")) -> DataFrame:
    """One row per data record: file_name, line_no, line_id and the raw text of each
    requested header column (NULL when absent)."""
    headers = file_headers(lines)
    records = later_lines(lines).filter(~F.col("blank"))
    joined = records.join(headers, "file_name")
    fields = csv_fields(F.col("record"))
    return joined.select(
        "file_name",
        "line_no",
        "line_id",
        *[field(F.col("names"), fields, c).alias(c) for c in columns],
    )

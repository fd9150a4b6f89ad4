"""Jobs over key/value text lines written by the map stages (``pair_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrank.operators import pairs as ops
from payrank.plans.sql_text import decimal_sql, strip_sql, whole_sql
from payrank.session import scratch_path
from payrank.sources.pair_lines import parse_pairs
from payrank.sources.tables import read_table


def parsed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_pairs(read_table(spark, tables_dir, "pair_lines"))


def pair_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value of every line that has a tab."""
    return parsed_pairs(spark, tables_dir)


def pair_value_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All numeric values of each amount key as one sorted list."""
    return ops.amount_value_groups(parsed_pairs(spark, tables_dir))


def pair_values_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All numeric values of every key, numbered in ascending order."""
    return ops.sorted_values(parsed_pairs(spark, tables_dir))


def pair_amount_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per class key."""
    return ops.amount_means(parsed_pairs(spark, tables_dir))


def pair_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed counts per 'fraud_type_' key, ranked."""
    return ops.type_counts(parsed_pairs(spark, tables_dir))


def pair_type_counts_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'TYPE<TAB>COUNT' lines in reverse text order, written as one text output."""
    lines = ops.type_count_lines(parsed_pairs(spark, tables_dir))
    ops.write_ordered_lines(lines, scratch_path(spark, "type-counts-text"))
    return lines


def pair_amount_means_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'KEY<TAB>MEAN' lines in reverse text order, written as one text output."""
    lines = ops.amount_mean_lines(parsed_pairs(spark, tables_dir))
    ops.write_ordered_lines(lines, scratch_path(spark, "amount-means-text"))
    return lines


PAIRS_CTE = f"""
WITH parts AS (
  SELECT line_id, {strip_sql('line')} AS s FROM pair_lines
), pairs AS (
  SELECT line_id, substr(s, 1, strpos(s, chr(9)) - 1) AS key, substr(s, strpos(s, chr(9)) + 1) AS value
  FROM parts WHERE strpos(s, chr(9)) > 0
)
"""

PAIR_LINES_PARSE_SQL = PAIRS_CTE + "SELECT line_id, key, value FROM pairs"

PAIR_AMOUNT_MEANS_SQL = PAIRS_CTE + f"""
SELECT key, avg(v) AS avg_value, count(v) AS n_values FROM (
  SELECT key, {decimal_sql('value')} AS v FROM pairs WHERE key IN ('fraud_amount', 'normal_amount'))
WHERE v IS NOT NULL GROUP BY key
"""

PAIR_VALUE_GROUPS_SQL = PAIRS_CTE + f"""
SELECT key, count(v) AS n_values, list(v ORDER BY v) AS values FROM (
  SELECT key, {decimal_sql('value')} AS v FROM pairs WHERE key IN ('fraud_amount', 'normal_amount'))
WHERE v IS NOT NULL GROUP BY key
"""

PAIR_TYPE_COUNTS_SQL = PAIRS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_count DESC, type) AS INTEGER) AS position, type, fraud_count FROM (
  SELECT substr(key, 12) AS type, CAST(sum(n) AS BIGINT) AS fraud_count FROM (
    SELECT key, {whole_sql('value')} AS n FROM pairs WHERE starts_with(key, 'fraud_type_'))
  WHERE n IS NOT NULL GROUP BY 1)
"""

PAIR_TYPE_COUNTS_TEXT_ORDER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line DESC) AS INTEGER) AS position, line FROM (
  SELECT type || chr(9) || CAST(fraud_count AS VARCHAR) AS line FROM ({PAIR_TYPE_COUNTS_SQL}))
"""

PAIR_VALUES_SORTED_SQL = PAIRS_CTE + f"""
SELECT key, row_number() OVER (PARTITION BY key ORDER BY value) AS position, value
FROM (SELECT key, {decimal_sql('value')} AS value FROM pairs) WHERE value IS NOT NULL
"""

"""Jobs over landed payment CSV files stored as lines (``payment_csv_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.functions.amounts import fraud_class, is_fraud, parse_decimal
from payrank.functions.text import shortest_decimal
from payrank.operators import fraud
from payrank.session import scratch_path
from payrank.sources.csv_lines import csv_fields, field, file_headers, later_lines, parse_records
from payrank.sources.tables import read_table
from payrank.plans.sql_text import decimal_sql, strip_sql


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_csv_lines")


def typed_records(lines: DataFrame) -> DataFrame:
    """One typed row per data record: file_name, line_no, type (raw, NULL when
    absent), amount (parsed or NULL), is_fraud, bad_amount."""
    records = parse_records(lines)
    amount = parse_decimal("amount")
    return records.select(
        "file_name",
        F.col("line_no").cast("int"),
        "type",
        amount.alias("amount"),
        is_fraud("isFraud").alias("is_fraud"),
        amount.isNull().alias("bad_amount"),
    )


def ingest_csv_lines(lines: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Parse every file by its own header, write the typed rows as a table and the
    bad-amount rows (with file and line) to a quarantine table."""
    typed = typed_records(lines)
    typed.write.mode("errorifexists").parquet(typed_path)
    stored = typed.sparkSession.read.parquet(typed_path)
    stored.filter("bad_amount").write.mode("errorifexists").parquet(quarantine_path)
    return stored


def payments_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payments parsed from landed CSV lines, bad amounts quarantined."""
    base = scratch_path(spark, "payments-csv-ingest")
    return ingest_csv_lines(csv_lines(spark, tables_dir), f"{base}/typed", f"{base}/quarantine")


def csv_fraud_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fraudulent and normal amount straight from the CSV lines."""
    records = parse_records(csv_lines(spark, tables_dir), columns=("amount", "isFraud"))
    return fraud.mean_amount_by_class(records, on_error="skip")


def csv_fraud_type_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types ranked by fraud count straight from the CSV lines."""
    records = parse_records(csv_lines(spark, tables_dir), columns=("type", "isFraud"))
    return fraud.rank_fraud_types(records)


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: records, blank lines, bad amounts and fraud records (zeros for
    header-only files)."""
    headers = file_headers(lines)
    later = later_lines(lines).join(headers, "file_name", "left")
    fields = csv_fields(F.col("record"))
    amount = parse_decimal(field(F.col("names"), fields, "amount"))
    flag = field(F.col("names"), fields, "isFraud")
    record = ~F.col("blank")
    per_line = later.select(
        "file_name",
        record.cast("long").alias("data_rows"),
        F.col("blank").cast("long").alias("blank_lines"),
        (record & amount.isNull()).cast("long").alias("bad_amount_rows"),
        (record & is_fraud(flag)).cast("long").alias("fraud_rows"),
    )
    zeros = headers.select("file_name", *[F.lit(0).cast("long").alias(c) for c in
                                          ("data_rows", "blank_lines", "bad_amount_rows", "fraud_rows")])
    return zeros.unionByName(per_line).groupBy("file_name").agg(
        *[F.sum(c).alias(c) for c in ("data_rows", "blank_lines", "bad_amount_rows", "fraud_rows")]
    )


def csv_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed CSV file, counts of records, blank lines, bad amounts and fraud."""
    return file_summary(csv_lines(spark, tables_dir))


def amount_pair_lines(lines: DataFrame) -> DataFrame:
    """Map stage of the means job: 'fraud_amount|normal_amount<TAB>value' per record
    whose amount parses, the value as the shortest decimal that reads back."""
    records = parse_records(lines, columns=("amount", "isFraud"))
    amount = parse_decimal("amount")
    return records.filter(amount.isNotNull()).select(
        "file_name",
        F.col("line_no").cast("int"),
        F.concat(fraud_class("isFraud"), F.lit("\t"), shortest_decimal(amount)).alias("line"),
    )


def type_pair_lines(lines: DataFrame) -> DataFrame:
    """Map stage of the ranking job: 'fraud_type_<type><TAB>1' per fraud record."""
    records = parse_records(lines, columns=("type", "isFraud"))
    return records.filter(is_fraud("isFraud")).select(
        "file_name",
        F.col("line_no").cast("int"),
        F.concat(F.lit("fraud_type_"), F.coalesce("type", F.lit("")), F.lit("\t1")).alias("line"),
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files, one line per row, in file order."""
    lines.sortWithinPartitions("file_name", "line_no").select("line").write.mode("errorifexists").text(path)


def amount_pairs_emit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key/value lines of labelled amounts from landed CSV records, written as text."""
    out = amount_pair_lines(csv_lines(spark, tables_dir))
    write_lines(out, scratch_path(spark, "amount-pairs"))
    return out


def fraud_type_pairs_emit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 'fraud_type_<type>' line per fraudulent CSV record, written as text."""
    out = type_pair_lines(csv_lines(spark, tables_dir))
    write_lines(out, scratch_path(spark, "type-pairs"))
    return out


# Reference SQL: the header/record parse of the CSV lines, as a CTE prefix.
CSV_RECORDS_CTE = f"""
WITH hdr AS (
  SELECT file_name, string_split({strip_sql('line')}, ',') AS names
  FROM payment_csv_lines WHERE line_no = 1
), later AS (
  SELECT file_name, line_no, {strip_sql('line')} AS record FROM payment_csv_lines WHERE line_no > 1
), rec AS (
  SELECT l.file_name, l.line_no, h.names,
         list_transform(regexp_extract_all(',' || l.record, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM later l JOIN hdr h USING (file_name)
  WHERE l.record <> ''
), cols AS (
  SELECT file_name, line_no,
    CASE WHEN coalesce(list_position(list_reverse(names), 'type'), 0) > 0
         THEN fields[len(names) - list_position(list_reverse(names), 'type') + 1] END AS type,
    CASE WHEN coalesce(list_position(list_reverse(names), 'amount'), 0) > 0
         THEN fields[len(names) - list_position(list_reverse(names), 'amount') + 1] END AS amount,
    CASE WHEN coalesce(list_position(list_reverse(names), 'isFraud'), 0) > 0
         THEN fields[len(names) - list_position(list_reverse(names), 'isFraud') + 1] END AS isFraud
  FROM rec
)
"""

CSV_FRAUD_MEANS_SQL = CSV_RECORDS_CTE + f"""
SELECT class, avg(a) AS avg_amount, count(a) AS n_rows FROM (
  SELECT CASE WHEN isFraud = '1' THEN 'fraud_amount' ELSE 'normal_amount' END AS class,
         {decimal_sql('amount')} AS a FROM cols)
WHERE a IS NOT NULL GROUP BY class
"""

CSV_FRAUD_TYPE_RANKING_SQL = CSV_RECORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY fraud_count DESC, type) AS INTEGER) AS position, type, fraud_count
FROM (SELECT coalesce(type, '') AS type, count(*) AS fraud_count FROM cols WHERE isFraud = '1' GROUP BY 1)
"""

PAYMENTS_CSV_INGEST_SQL = CSV_RECORDS_CTE + f"""
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, type, {decimal_sql('amount')} AS amount,
       coalesce(isFraud = '1', false) AS is_fraud, {decimal_sql('amount')} IS NULL AS bad_amount
FROM cols
"""

CSV_FILE_SUMMARY_SQL = CSV_RECORDS_CTE + f"""
SELECT h.file_name,
       (SELECT count(*) FROM later l WHERE l.file_name = h.file_name AND l.record <> '') AS data_rows,
       (SELECT count(*) FROM later l WHERE l.file_name = h.file_name AND l.record = '') AS blank_lines,
       (SELECT count(*) FROM cols c WHERE c.file_name = h.file_name AND {decimal_sql('c.amount')} IS NULL) AS bad_amount_rows,
       (SELECT count(*) FROM cols c WHERE c.file_name = h.file_name AND c.isFraud = '1') AS fraud_rows
FROM hdr h
"""

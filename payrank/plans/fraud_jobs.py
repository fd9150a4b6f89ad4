"""Fraud summary jobs over the landed ``payments`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrank.functions.text import fixed_decimals
from payrank.functions.amounts import is_fraud, parse_decimal
from payrank.operators import fraud
from payrank.operators.lineage import materialize
from payrank.plans.sql_text import class_sql, decimal_sql, fraud_sql
from payrank.session import scratch_path
from payrank.sources.tables import read_table


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def fraud_mean_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fraudulent and normal amount, skipping amounts that do not parse."""
    return fraud.mean_amount_by_class(payments(spark, tables_dir), on_error="skip")


FRAUD_MEAN_AMOUNT_SQL = f"""
SELECT class, avg(amount) AS avg_amount, count(amount) AS n_rows
FROM (SELECT {class_sql('isFraud')} AS class, {decimal_sql('amount')} AS amount FROM payments)
WHERE amount IS NOT NULL
GROUP BY class
"""


def fraud_mean_amount_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same means, but any amount that does not parse fails the job."""
    return fraud.mean_amount_by_class(payments(spark, tables_dir), on_error="fail")


def fraud_type_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types ranked by their number of fraudulent payments."""
    return fraud.rank_fraud_types(payments(spark, tables_dir))


FRAUD_TYPE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_count DESC, type) AS INTEGER) AS position, type, fraud_count
FROM (SELECT coalesce(type, '') AS type, count(*) AS fraud_count FROM payments
      WHERE {fraud_sql('isFraud')} GROUP BY 1)
"""

RULE = "-" * 77
MEANS_TITLE = "Средний размер транзакций, которые были отмечены как:"
FRAUD_MEAN_LABEL = "-мошеннические: "
NORMAL_MEAN_LABEL = "-обычные: "
RANKING_TITLE = "Распределение мошеннических транзакций по типам операций:"
COUNT_SUFFIX = " транзакция(-ий)"


def fraud_report_lines(payments_df: DataFrame) -> DataFrame:
    """The printed fraud summary as numbered lines: the two class means at two
    decimals (a missing class prints 0.00), then the numbered type ranking."""
    means = fraud.mean_amount_by_class(payments_df, on_error="skip").agg(
        F.max(F.when(F.col("class") == "fraud_amount", F.col("avg_amount"))).alias("fraud"),
        F.max(F.when(F.col("class") == "normal_amount", F.col("avg_amount"))).alias("normal"),
    )

    def line(no: int, text) -> F.Column:
        return F.struct(F.lit(no).alias("line_no"), (text if isinstance(text, F.Column) else F.lit(text)).alias("line"))

    head = means.select(
        F.explode(
            F.array(
                line(1, RULE),
                line(2, MEANS_TITLE),
                line(3, F.concat(F.lit(FRAUD_MEAN_LABEL), fixed_decimals(F.coalesce("fraud", F.lit(0.0)), 2))),
                line(4, F.concat(F.lit(NORMAL_MEAN_LABEL), fixed_decimals(F.coalesce("normal", F.lit(0.0)), 2))),
                line(5, RULE),
                line(6, ""),
                line(7, RULE),
                line(8, RANKING_TITLE),
            )
        ).alias("l")
    ).select("l.*")
    ranking = fraud.rank_fraud_types(payments_df)
    body = ranking.select(
        (F.col("position") + 8).alias("line_no"),
        F.concat(F.col("position").cast("string"), F.lit(". "), "type", F.lit(": "),
                 F.col("fraud_count").cast("string"), F.lit(COUNT_SUFFIX)).alias("line"),
    )
    tail = ranking.agg(F.count(F.lit(1)).alias("n")).select((F.col("n") + 9).alias("line_no"), F.lit(RULE).alias("line"))
    return head.unionByName(body).unionByName(tail).select(F.col("line_no").cast("int"), "line")


def fraud_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed fraud summary lines."""
    return fraud_report_lines(payments(spark, tables_dir))


def fraud_label_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment with a parsable amount, labelled fraud_amount or normal_amount."""
    return fraud.label_amounts(payments(spark, tables_dir))


FRAUD_LABEL_AMOUNTS_SQL = f"""
SELECT tx_id, key, amount FROM (
  SELECT tx_id, {class_sql('isFraud')} AS key, {decimal_sql('amount')} AS amount FROM payments)
WHERE amount IS NOT NULL
"""


def payments_amount_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose amount does not parse, raw amount text kept."""
    return fraud.amount_rejects(payments(spark, tables_dir))


PAYMENTS_AMOUNT_REJECTS_SQL = f"""
SELECT tx_id, amount, {fraud_sql('isFraud')} AS is_fraud FROM payments WHERE {decimal_sql('amount')} IS NULL
"""


def fraud_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of raw isFraud texts and their class."""
    return fraud.flag_values(payments(spark, tables_dir))


FRAUD_FLAG_VALUES_SQL = f"""
SELECT isFraud AS flag_value, {fraud_sql('isFraud')} AS is_fraud, count(*) AS n_rows FROM payments GROUP BY isFraud
"""


def fraud_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type: all payments, fraud payments and the fraud share."""
    return fraud.fraud_rate_by_type(payments(spark, tables_dir))


FRAUD_RATE_BY_TYPE_SQL = f"""
SELECT type, n_rows, fraud_rows, fraud_rows / n_rows AS fraud_rate FROM (
  SELECT coalesce(type, '') AS type, count(*) AS n_rows,
         count(*) FILTER (WHERE {fraud_sql('isFraud')}) AS fraud_rows
  FROM payments GROUP BY 1)
"""


def fraud_mean_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean parsed amount per type and class."""
    return fraud.mean_amount_by_type(payments(spark, tables_dir))


FRAUD_MEAN_BY_TYPE_SQL = f"""
SELECT type, class, avg(amount) AS avg_amount, count(amount) AS n_rows FROM (
  SELECT coalesce(type, '') AS type, {class_sql('isFraud')} AS class, {decimal_sql('amount')} AS amount
  FROM payments)
WHERE amount IS NOT NULL GROUP BY type, class
"""


def fraud_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of the span: counts and class means."""
    return fraud.hourly_summary(payments(spark, tables_dir))


FRAUD_HOURLY_SUMMARY_SQL = f"""
SELECT step, count(*) AS n_rows, count(*) FILTER (WHERE f) AS fraud_rows,
       avg(CASE WHEN f THEN amount END) AS fraud_avg_amount,
       avg(CASE WHEN NOT f THEN amount END) AS normal_avg_amount
FROM (SELECT step, {fraud_sql('isFraud')} AS f, {decimal_sql('amount')} AS amount FROM payments)
GROUP BY step
"""


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of parsed amounts per class."""
    return fraud.amount_quantiles(payments(spark, tables_dir))


def sampled_fraud_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class means estimated from a 10% random sample of payments."""
    return fraud.sampled_class_means(payments(spark, tables_dir), fraction=0.1)


def flagged_rule_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the old flagging rule against the fraud label, per type."""
    return fraud.flag_rule_quality(payments(spark, tables_dir))


FLAGGED_RULE_QUALITY_SQL = f"""
SELECT type, n_payments, fraud_payments, flagged_payments, flagged_fraud_payments,
       CASE WHEN flagged_payments > 0 THEN flagged_fraud_payments / flagged_payments END AS precision,
       CASE WHEN fraud_payments > 0 THEN flagged_fraud_payments / fraud_payments END AS recall
FROM (
  SELECT coalesce(type, '') AS type, count(*) AS n_payments,
         count(*) FILTER (WHERE {fraud_sql('isFraud')}) AS fraud_payments,
         count(*) FILTER (WHERE coalesce(flagged = '1', false)) AS flagged_payments,
         count(*) FILTER (WHERE {fraud_sql('isFraud')} AND coalesce(flagged = '1', false)) AS flagged_fraud_payments
  FROM (SELECT DISTINCT ON (tx_id) * FROM payments)
  GROUP BY 1)
"""


def payer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all payments and of all fraud that each payer account holds."""
    by_payer = payments(spark, tables_dir).groupBy("payer").agg(
        F.count(F.lit(1)).alias("n_payments"), F.count_if(is_fraud("isFraud")).alias("fraud_payments"))
    by_payer = materialize(by_payer, "payments-by-payer")
    total = by_payer.agg(F.sum("n_payments").alias("n"), F.sum("fraud_payments").alias("fraud")).first()
    return by_payer.select(
        "payer", "n_payments", F.try_divide("n_payments", F.lit(total["n"])).alias("payment_share"),
        "fraud_payments", F.coalesce(F.try_divide("fraud_payments", F.lit(total["fraud"])), F.lit(0.0)).alias("fraud_share"))


PAYER_CONCENTRATION_SQL = """
SELECT payer, count(*) AS n_payments, count(*) / sum(count(*)) OVER () AS payment_share,
  count(*) FILTER (isFraud = '1') AS fraud_payments,
  coalesce(count(*) FILTER (isFraud = '1') / nullif(sum(count(*) FILTER (isFraud = '1')) OVER (), 0), 0.0) AS fraud_share
FROM payments GROUP BY payer
"""


def fraud_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments above the payer's balance before them: written as a table, counted per type."""
    compared = payments(spark, tables_dir).withColumn(
        "above", parse_decimal("amount") > parse_decimal("payer_balance_before"))
    compared.filter("above").drop("above").write.parquet(scratch_path(spark, "amount-outliers"))
    return compared.groupBy(F.coalesce("type", F.lit("")).alias("type")).agg(
        F.count("above").alias("n_comparable"), F.count_if("above").alias("n_outliers"),
        F.count_if(F.col("above") & is_fraud("isFraud")).alias("fraud_outliers"))


FRAUD_AMOUNT_OUTLIERS_SQL = f"""
SELECT type, count(above) AS n_comparable, count(*) FILTER (above) AS n_outliers,
  count(*) FILTER (above AND isFraud = '1') AS fraud_outliers
FROM (SELECT coalesce(type, '') AS type, isFraud,
  {decimal_sql('amount')} > {decimal_sql('payer_balance_before')} AS above FROM payments)
GROUP BY type
"""


def fraud_figures_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's fraud figures as they were known at the end of every later day on which
    payments of that day arrived."""
    payments = read_table(spark, tables_dir, "payments").select("tx_id", "event_time", "ingested_at", "amount", "isFraud").distinct()
    amount, is_bad = parse_decimal("amount"), is_fraud("isFraud")
    arrived = payments.groupBy(F.to_date("event_time").alias("event_date"), F.to_date("ingested_at").alias("known_date")).agg(
        F.count(F.lit(1)).alias("n_payments"), F.count_if(is_bad).alias("fraud_payments"),
        *[f.alias(f"{name}_{part}") for name, of in (("fraud", is_bad), ("normal", ~is_bad))
          for part, f in (("sum", F.sum(F.when(of, amount))), ("n", F.count(F.when(of, amount))))])
    # one row per pair of days from here on
    so_far = Window.partitionBy("event_date").orderBy("known_date")
    known = lambda c: F.sum(c).over(so_far)
    return arrived.select(
        "event_date", "known_date", *[known(c).alias(c) for c in ("n_payments", "fraud_payments")],
        *[F.try_divide(known(f"{c}_sum"), known(f"{c}_n")).alias(f"{c}_avg_amount") for c in ("fraud", "normal")])


FRAUD_FIGURES_RESTATED_SQL = f"""
WITH p AS (SELECT DISTINCT tx_id, event_time::DATE AS event_date, ingested_at::DATE AS arrived, {decimal_sql("amount")} AS amount,
                  coalesce(isFraud = '1', false) AS fraud FROM payments),
days AS (SELECT DISTINCT event_date, arrived AS known_date FROM p)
SELECT event_date, known_date, count(*) AS n_payments, count(*) FILTER (WHERE fraud) AS fraud_payments,
       avg(amount) FILTER (WHERE fraud) AS fraud_avg_amount, avg(amount) FILTER (WHERE NOT fraud) AS normal_avg_amount
FROM days JOIN p USING (event_date) WHERE arrived <= known_date GROUP BY ALL
"""


def fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts grouped by the fraudulent payments that connect them."""
    return fraud.fraud_rings(payments(spark, tables_dir))

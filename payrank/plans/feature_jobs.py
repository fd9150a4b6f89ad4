"""Features of a payment for fraud models: what was known when it happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.functions.amounts import is_fraud, parse_decimal
from payrank.functions.times import micros_utc
from payrank.operators.history import MINUTE, sums_before
from payrank.operators.lineage import materialize
from payrank.plans.sql_text import decimal_sql
from payrank.sources.tables import read_table

DAY = 24 * 60 * MINUTE


def activity_before(payments: DataFrame, span: int = DAY) -> DataFrame:
    """Per tx_id, the number and parsed amount of the same payer's payments in the
    ``span`` (microseconds) before it; payments at the same instant do not count."""
    events = materialize(payments.select("tx_id", "payer", "event_time", "amount").distinct().select(
        F.col("tx_id").alias("id"), "payer", micros_utc("event_time").alias("at"), F.lit(1).cast("long").alias("n_earlier"),
        F.coalesce(parse_decimal("amount"), F.lit(0.0)).alias("amount_earlier")), "payer-events")
    return sums_before(events, events.select("id", "payer", "at"), ["payer"], ["n_earlier", "amount_earlier"], span).withColumnRenamed(
        "id", "tx_id")


def payer_activity_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how much each payment's payer paid in the 24 hours before."""
    return activity_before(read_table(spark, tables_dir, "payments"))


PAYER_ACTIVITY_24H_SQL = f"""
WITH p AS (SELECT DISTINCT tx_id, payer, event_time, {decimal_sql('amount')} AS amount FROM payments)
SELECT a.tx_id, count(b.tx_id) AS n_earlier, coalesce(sum(b.amount), 0.0) AS amount_earlier
FROM p a LEFT JOIN p b ON b.payer = a.payer AND b.event_time < a.event_time AND b.event_time >= a.event_time - INTERVAL 24 HOUR
GROUP BY a.tx_id
"""


def payee_history(payments: DataFrame) -> DataFrame:
    """Per tx_id, the payments to the same payee that had arrived before it happened: all,
    fraudulent ones, and those of the same payer.  What arrived later was not known yet."""
    rows = materialize(payments.select("tx_id", "payer", "payee", "event_time", "ingested_at", "isFraud").distinct().select(
        F.col("tx_id").alias("id"), "payer", "payee", micros_utc("event_time").alias("happened"),
        micros_utc("ingested_at").alias("at"), F.lit(1).cast("long").alias("n_known"), is_fraud("isFraud").cast("long").alias("n_known_fraud")),
        "payee-events")
    moments = rows.select("id", "payer", "payee", F.col("happened").alias("at"))
    by_payee = sums_before(rows, moments, ["payee"], ["n_known", "n_known_fraud"], tile=60 * MINUTE)
    by_pair = sums_before(rows, moments, ["payee", "payer"], ["n_known"], tile=60 * MINUTE)
    # a payment with an arrival before its own time would count for itself
    itself = rows.filter("at < happened AND payee IS NOT NULL")
    none = F.lit(0).cast("long")
    return (
        by_payee.withColumn("n_known_same_payer", none)
        .unionByName(by_pair.select("id", none.alias("n_known"), none.alias("n_known_fraud"), F.col("n_known").alias("n_known_same_payer")))
        .unionByName(itself.select("id", (-F.col("n_known")).alias("n_known"), (-F.col("n_known_fraud")).alias("n_known_fraud"),
                                   F.when(F.col("payer").isNotNull(), -F.col("n_known")).otherwise(none).alias("n_known_same_payer")))
        .groupBy(F.col("id").alias("tx_id"))
        .agg(*[F.sum(c).alias(c) for c in ("n_known", "n_known_fraud", "n_known_same_payer")])
    )


def payee_history_at_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known about each payment's payee when it happened."""
    return payee_history(read_table(spark, tables_dir, "payments"))


PAYEE_HISTORY_AT_PAYMENT_SQL = """
WITH p AS (SELECT DISTINCT tx_id, payer, payee, event_time, ingested_at, coalesce(isFraud = '1', false) AS fraud FROM payments)
SELECT a.tx_id, count(b.tx_id) AS n_known, count(b.tx_id) FILTER (WHERE b.fraud) AS n_known_fraud,
       count(b.tx_id) FILTER (WHERE b.payer = a.payer) AS n_known_same_payer
FROM p a LEFT JOIN p b ON b.payee = a.payee AND b.ingested_at < a.event_time AND b.tx_id <> a.tx_id
GROUP BY a.tx_id
"""

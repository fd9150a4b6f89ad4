"""Streaming jobs over landed payments and landed payment CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.functions.times import as_utc, without_zone
from payrank.functions.amounts import fraud_class, is_fraud, parse_decimal
from payrank.operators import files
from payrank.operators.fraud import raw_type
from payrank.plans.csv_jobs import typed_records
from payrank.streaming.runner import batch_writer, latest_per_key, read_batches, read_landing, run

CSV_LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
PAYMENT_SCHEMA = (
    "tx_id bigint, step int, event_time timestamp_ntz, ingested_at timestamp_ntz, type string, amount string, "
    "payer string, payer_balance_before string, payer_balance_after string, payee string, "
    "payee_balance_before string, payee_balance_after string, isFraud string, flagged string"
)


def ingest_csv_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> DataFrame:
    """Parse arriving CSV lines into the typed table ``<out_dir>/typed`` and the
    bad-amount quarantine ``<out_dir>/quarantine``.

    Headers are kept in ``<out_dir>/headers`` and every batch parses its data lines with
    the headers seen so far.  Lines that arrive before their file's header wait in
    ``<out_dir>/waiting`` and are parsed in the batch that brings it.
    """
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        headers = batch.filter(F.col("line_no") == 1)
        files.commit_folder(spark, f"{out}/headers/batch={batch_id}", lambda p: headers.write.parquet(p))
        known = spark.read.parquet(f"{out}/headers").filter(F.col("batch") <= batch_id)
        data = batch.filter(F.col("line_no") > 1)
        early = data.join(known, "file_name", "left_anti")
        files.commit_folder(spark, f"{out}/waiting/batch={batch_id}", lambda p: early.select(*data.columns).write.parquet(p))
        first_seen = known.groupBy("file_name").agg(F.min("batch").alias("since")).filter(F.col("since") == batch_id)
        waited = spark.read.parquet(f"{out}/waiting").filter(F.col("batch") < batch_id).drop("batch")
        complete = waited.join(first_seen, "file_name", "left_semi").select(*data.columns)
        typed = typed_records(data.unionByName(complete).unionByName(known.drop("batch")))
        files.commit_folder(spark, f"{out}/typed/batch={batch_id}", lambda p: typed.write.parquet(p))
        stored = spark.read.parquet(f"{out}/typed/batch={batch_id}")
        files.commit_folder(spark, f"{out}/quarantine/batch={batch_id}",
                            lambda p: stored.filter("bad_amount").write.parquet(p))

    stream = read_landing(spark, landing_dir, CSV_LINE_SCHEMA, files_per_batch)
    run(spark, stream.writeStream.foreachBatch(handle), checkpoint_dir, state_partitions)
    typed = read_batches(spark, f"{out}/typed")
    if typed is None:
        return spark.createDataFrame([], "file_name string, line_no int, type string, amount double, "
                                         "is_fraud boolean, bad_amount boolean")
    return typed.drop("batch")


def _complete_mode(spark, stream_df: DataFrame, out_dir: str, checkpoint_dir: str, state_partitions: int | None) -> DataFrame | None:
    handler = batch_writer(spark, out_dir, lambda df, _, p: df.write.parquet(p))
    run(spark, stream_df.writeStream.outputMode("complete").foreachBatch(handler), checkpoint_dir, state_partitions)
    done = files.committed_batches(spark, out_dir)
    if not done:
        return None
    return spark.read.parquet(f"{out_dir.rstrip('/')}/batch={done[-1]}")


def fraud_means_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> DataFrame:
    """Running mean fraudulent and normal amount; the state lives in the checkpoint,
    each batch writes the full current result."""
    payments = read_landing(spark, landing_dir, PAYMENT_SCHEMA, files_per_batch)
    means = (
        payments.select(fraud_class("isFraud").alias("class"), parse_decimal("amount").alias("amount"))
        .filter(F.col("amount").isNotNull())
        .groupBy("class")
        .agg(F.avg("amount").alias("avg_amount"), F.count("amount").alias("n_rows"))
    )
    result = _complete_mode(spark, means, out_dir, checkpoint_dir, state_partitions)
    return result if result is not None else spark.createDataFrame([], "class string, avg_amount double, n_rows bigint")


def fraud_type_counts_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
    state_partitions: int | None = None,
) -> DataFrame:
    """Running fraud count per raw type."""
    payments = read_landing(spark, landing_dir, PAYMENT_SCHEMA, files_per_batch)
    counts = payments.filter(is_fraud("isFraud")).groupBy(raw_type().alias("type")).agg(
        F.count(F.lit(1)).alias("fraud_count")
    )
    result = _complete_mode(spark, counts, out_dir, checkpoint_dir, state_partitions)
    return result if result is not None else spark.createDataFrame([], "type string, fraud_count bigint")


def hourly_fraud_counts_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
    state_partitions: int | None = None,
    lateness: str = "97 hours",
) -> DataFrame:
    """Event-time hourly payment and fraud counts; hours are those of the stored,
    zone-less times.

    Payments may arrive four days late; the hour more keeps one on the edge.  Rows up to ``lateness`` behind the latest event time seen are accepted; a tx_id
    delivered again within that horizon is dropped, so each payment counts once.
    Batches emit updated windows; the final table holds each window's latest row.
    """
    payments = read_landing(spark, landing_dir, PAYMENT_SCHEMA, files_per_batch)
    counts = (
        payments.withColumn("event_time", as_utc("event_time"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["tx_id"])
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_payments"), F.count_if(is_fraud("isFraud")).alias("fraud_payments"))
        .select(without_zone("w.start").alias("window_start"), "n_payments", "fraud_payments")
    )
    handler = batch_writer(spark, out_dir, lambda df, _, p: df.write.parquet(p))
    run(spark, counts.writeStream.outputMode("update").foreachBatch(handler), checkpoint_dir, state_partitions)
    rows = read_batches(spark, out_dir)
    if rows is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, n_payments bigint, fraud_payments bigint")
    return latest_per_key(rows, ["window_start"])

"""Cleaning of landed payments: replay removal, field validation and an idempotent
merge into a table keyed by tx_id."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from payrank.functions.amounts import parse_decimal
from payrank.operators import files
from payrank.operators.lineage import attach_buckets, bucket_count, bucketed_folder, materialize
from payrank.session import scratch_path, state_path
from payrank.sources.csv_files import read_csv, write_csv
from payrank.sources.tables import read_table, table_path

PAYMENT_TYPES = ("CASH_OUT", "PAYMENT", "CASH_IN", "TRANSFER", "DEBIT")


def dedup(payments: DataFrame) -> DataFrame:
    """One row per tx_id.  Rows sharing a tx_id are exact copies, so whole rows are
    compared: a hash aggregate that drops copies before the shuffle."""
    return payments.distinct()


def payments_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with replayed records removed."""
    return dedup(read_table(spark, tables_dir, "payments"))


def validate(payments: DataFrame) -> DataFrame:
    """Every distinct payment with its delivery count and field checks."""
    distinct = payments.groupBy(*payments.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.withColumns(
        {
            "amount_ok": parse_decimal("amount").isNotNull(),
            "type_ok": F.coalesce(F.col("type").isin(*PAYMENT_TYPES), F.lit(False)),
            "flag_ok": F.coalesce(F.col("isFraud").isin("0", "1"), F.lit(False)),
        }
    )


def write_validated(validated: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Passing payments to the clean table, failing ones to quarantine."""
    ok = F.col("amount_ok") & F.col("type_ok") & F.col("flag_ok")
    validated.filter(ok).write.parquet(clean_path)
    validated.filter(~ok).write.parquet(quarantine_path)


def payments_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct payment: copies and which field checks pass."""
    validated = materialize(validate(read_table(spark, tables_dir, "payments")), "payments-validated")
    base = scratch_path(spark, "payments-validation")
    write_validated(validated, f"{base}/clean", f"{base}/quarantine")
    return validated.select("tx_id", "copies", "amount_ok", "type_ok", "flag_ok")


@dataclass(frozen=True)
class MergeTarget:
    """A payments table keyed by tx_id: committed folders of files bucketed by tx_id.

    The bucket count is part of the folder's name, so every later merge keeps to it."""

    spark: SparkSession
    path: str
    buckets: int
    schema: StructType

    def rows(self) -> DataFrame | None:
        """The payments merged so far; None before the first."""
        if not files.committed_parts(self.spark, self.path):
            return None
        schema = StructType([*self.schema, StructField("part", StringType())])
        return attach_buckets(self.spark, self.path, schema, ["tx_id"], self.buckets, "part").drop("part")

    def fresh(self, batch: DataFrame) -> DataFrame:
        """The batch's payments that the target lacks.  Only the batch moves: its rows go to
        the buckets that may hold their tx_id."""
        rows, present = dedup(batch), self.rows()
        return rows if present is None else rows.join(present.select("tx_id"), "tx_id", "left_anti").select(*batch.columns)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's new payments; those already in the target are left alone.

        They are written beside the target and moved in only when complete.  A rerun or a
        restart with the same input therefore adds nothing, and rows that arrive later
        for the same period are still merged."""
        fresh = self.fresh(batch)
        if not fresh.isEmpty():
            part = f"{self.path}/part=b{batch_id}-{uuid.uuid4().hex[:12]}"
            files.commit_folder(self.spark, part, lambda p: bucketed_folder(fresh, ["tx_id"], self.buckets, p))


def merge_target(payments: DataFrame, target: str) -> MergeTarget:
    """The merge target in the folder ``target``; a new one gets buckets for the size of ``payments``."""
    spark, target = payments.sparkSession, target.rstrip("/")
    names = [folder.rstrip("/").rsplit("/", 1)[1] for folder in files.list_dirs(spark, target)]
    known = [int(name.split("=")[1]) for name in names if name.startswith("buckets=") and name[8:].isdigit()]
    buckets = known[0] if known else bucket_count(payments)
    return MergeTarget(spark, f"{target}/buckets={buckets}", buckets, payments.schema)


def upsert(spark: SparkSession, payments: DataFrame, target: str, batch_days: int = 7) -> DataFrame:
    """Merge payments into ``target`` in arrival order, one batch per ``batch_days``
    days of ingested_at, and return the target's content, all columns as they came."""
    table = merge_target(payments, target)
    rows = payments.withColumn("_batch", F.floor(F.unix_date(F.to_date("ingested_at")) / F.lit(batch_days)).cast("int"))
    for (batch_id,) in rows.select("_batch").distinct().orderBy("_batch").collect():
        table.merge(rows.filter(F.col("_batch").eqNullSafe(F.lit(batch_id))).drop("_batch"), batch_id)
    merged = table.rows()
    return merged if merged is not None else payments.limit(0)


def payments_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge payments into their target keyed by tx_id, batch by batch.

    The target stays beside the checkpoints: merging the same payments again changes
    nothing, and changed payments start a new one."""
    payments = files.fingerprint(spark, table_path(tables_dir, "payments"))
    return upsert(spark, read_table(spark, tables_dir, "payments"), state_path(spark, "payments-target", payments))


PAYMENTS_DEDUP_SQL = "SELECT DISTINCT * FROM payments"


def payments_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with a note that spans lines, exported as CSV files and loaded back."""
    text = {c: F.coalesce(c, F.lit("")) for c in ("payer", "type", "payee")}
    note = F.concat(text["payer"], F.lit(', "'), text["type"], F.lit('"\n'), text["payee"])
    payments = read_table(spark, tables_dir, "payments").withColumn("note", note)
    path = scratch_path(spark, "payments-csv")
    write_csv(payments, path)
    return read_csv(spark, path, payments.schema)


PAYMENTS_CSV_FILES_SQL = """
SELECT *, coalesce(payer, '') || ', "' || coalesce(type, '') || '"' || chr(10) || coalesce(payee, '') AS note FROM payments
"""

"""Fraud summaries over payment records whose fields are landed text.

A record is fraud when its isFraud text is exactly '1'.  Amounts parse as plain
decimal numbers; records whose amount does not parse are skipped by the means
(lenient mode) or fail the job (strict mode), and never affect counts by type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrank.functions.amounts import fraud_class, is_fraud, parse_decimal
from payrank.operators.components import connected_components
from payrank.operators.lineage import materialize


def label_amounts(payments: DataFrame, keep: tuple[str, ...] = ("tx_id",)) -> DataFrame:
    """Map stage of the means job: one row per record whose amount parses, with its
    class key ('fraud_amount' or 'normal_amount') and the parsed double."""
    return (
        payments.select(*keep, fraud_class("isFraud").alias("key"), parse_decimal("amount").alias("amount"))
        .filter(F.col("amount").isNotNull())
    )


def class_means(labelled: DataFrame, key: str = "key", amount: str = "amount", out_key: str = "class") -> DataFrame:
    """Mean and count per class key (partial aggregation before the shuffle)."""
    return labelled.groupBy(F.col(key).alias(out_key)).agg(
        F.avg(amount).alias("avg_amount"), F.count(amount).alias("n_rows")
    )


def mean_amount_by_class(payments: DataFrame, on_error: str = "skip") -> DataFrame:
    """Mean fraudulent and normal amount.

    ``on_error='skip'`` drops records whose amount does not parse; ``'fail'`` makes
    the job raise when any amount (NULL and empty included) does not parse.  The
    failure is raised inside the same scan, so nothing is produced.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    parsed = payments.select(fraud_class("isFraud").alias("key"), "amount", parse_decimal("amount").alias("value"))
    if on_error == "fail":
        parsed = parsed.select(
            "key",
            F.when(
                F.col("value").isNull(),
                F.raise_error(F.concat(F.lit("amount does not parse: "), F.coalesce(F.col("amount"), F.lit("NULL")))),
            )
            .otherwise(F.col("value"))
            .cast("double")
            .alias("value"),
        )
    else:
        parsed = parsed.filter(F.col("value").isNotNull())
    return class_means(parsed, amount="value")


def raw_type(col: str = "type"):
    """The type text as landed, NULL counting as ''."""
    return F.coalesce(F.col(col), F.lit(""))


def number_by_count(counts: DataFrame, count_col: str, key_col: str, position: str = "position") -> DataFrame:
    """Number rows from 1 by count descending, ties by key ascending (code points).

    Runs on an aggregated result with one row per key.
    """
    w = Window.orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    return counts.withColumn(position, F.row_number().over(w))


def fraud_type_counts(payments: DataFrame) -> DataFrame:
    """Fraud records per raw type, types without fraud left out."""
    return (
        payments.filter(is_fraud("isFraud"))
        .groupBy(raw_type().alias("type"))
        .agg(F.count(F.lit(1)).alias("fraud_count"))
    )


def rank_fraud_types(payments: DataFrame) -> DataFrame:
    """Types ranked by their number of fraud records: position, type, fraud_count."""
    ranked = number_by_count(fraud_type_counts(payments), "fraud_count", "type")
    return ranked.select(F.col("position").cast("int"), "type", "fraud_count")


def fraud_rate_by_type(payments: DataFrame) -> DataFrame:
    """Per raw type: all records, fraud records and their share."""
    return (
        payments.groupBy(raw_type().alias("type"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(is_fraud("isFraud")).alias("fraud_rows"),
        )
        .withColumn("fraud_rate", F.col("fraud_rows") / F.col("n_rows"))
    )


def mean_amount_by_type(payments: DataFrame) -> DataFrame:
    """Mean parsed amount per (raw type, class)."""
    labelled = label_amounts(payments.withColumn("type", raw_type()), keep=("type",))
    return labelled.groupBy("type", F.col("key").alias("class")).agg(
        F.avg("amount").alias("avg_amount"), F.count("amount").alias("n_rows")
    )


def hourly_summary(payments: DataFrame) -> DataFrame:
    """Per step (hour of the span): records, fraud records and the class means."""
    fraud = is_fraud("isFraud")
    amount = parse_decimal("amount")
    return payments.groupBy("step").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(fraud).alias("fraud_rows"),
        F.avg(F.when(fraud, amount)).alias("fraud_avg_amount"),
        F.avg(F.when(~fraud, amount)).alias("normal_avg_amount"),
    )


def flag_values(payments: DataFrame) -> DataFrame:
    """Distribution of the raw isFraud texts and the class each maps to."""
    return payments.groupBy(F.col("isFraud").alias("flag_value")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "flag_value", is_fraud("flag_value").alias("is_fraud"), "n_rows"
    )


def amount_rejects(payments: DataFrame) -> DataFrame:
    """Quarantine list: every record whose amount does not parse, raw text kept."""
    return payments.filter(parse_decimal("amount").isNull()).select(
        "tx_id", "amount", is_fraud("isFraud").alias("is_fraud")
    )


def amount_quantiles(payments: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the parsed amounts per class.

    ``percentile_approx`` keeps a mergeable summary per class, so the groups are
    reduced map-side and no class is ever sorted whole; with the default accuracy the
    rank error is at most n / 10000.
    """
    labelled = label_amounts(payments, keep=())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = labelled.groupBy(F.col("key").alias("class")).agg(
        F.percentile_approx("amount", qs, accuracy).alias("amounts")
    )
    return summary.select(
        "class", F.explode(F.arrays_zip(qs.alias("quantile"), F.col("amounts").alias("amount"))).alias("q")
    ).select("class", F.col("q.quantile").alias("quantile"), F.col("q.amount").alias("amount"))


def sampled_class_means(payments: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Class means estimated from a Bernoulli sample of the records.

    Each record is kept with probability ``fraction``; the estimate is the mean of the
    sampled parsed amounts, with the sample size and a normal-approximation standard
    error of the mean.
    """
    sample = label_amounts(payments.sample(withReplacement=False, fraction=fraction, seed=seed), keep=())
    return sample.groupBy(F.col("key").alias("class")).agg(
        F.avg("amount").alias("avg_amount"),
        F.count("amount").alias("n_sampled"),
        (F.stddev_samp("amount") / F.sqrt(F.count("amount"))).alias("std_error"),
    ).withColumn("fraction", F.lit(float(fraction)))


def flag_rule_quality(payments: DataFrame) -> DataFrame:
    """How well the old rule's ``flagged`` marks match the fraud label, per raw type,
    over distinct payments: counts, precision and recall (NULL when undefined)."""
    distinct = payments.distinct()
    flagged = F.coalesce(F.col("flagged") == F.lit("1"), F.lit(False))
    fraud = is_fraud("isFraud")
    counts = distinct.groupBy(raw_type().alias("type")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(fraud).alias("fraud_payments"),
        F.count_if(flagged).alias("flagged_payments"),
        F.count_if(fraud & flagged).alias("flagged_fraud_payments"),
    )
    return counts.withColumns(
        {
            "precision": F.try_divide("flagged_fraud_payments", "flagged_payments"),
            "recall": F.try_divide("flagged_fraud_payments", "fraud_payments"),
        }
    )


def fraud_rings(payments: DataFrame) -> DataFrame:
    """Accounts that fraudulent payments(payer, payee, isFraud) join, directly or through others.

    One row per account named in a fraudulent payment: account, ring (the ring's first
    account in code-point order) and ring_size.  Null and empty texts name no account, so
    such a payment joins nothing, but its other account still counts, in a ring of its own
    if need be.
    """
    payer, payee = (F.when(F.col(c) != "", F.col(c)) for c in ("payer", "payee"))
    links = materialize(payments.filter(is_fraud("isFraud")).select(payer.alias("low"), payee.alias("high")).distinct(), "fraud-links")
    accounts = links.select(F.explode(F.array("low", "high")).alias("account")).filter("account is not null").distinct()
    joined = connected_components(links).select(F.col("node").alias("account"), "component")
    rings = materialize(accounts.join(joined, "account", "left").select(
        "account", F.coalesce("component", "account").alias("ring")), "fraud-rings")
    return rings.join(rings.groupBy("ring").agg(F.count("*").alias("ring_size")), "ring").select("account", "ring", "ring_size")

"""A fraud classifier trained on labelled payments with Spark ML.

Features come from the landed text fields: the payment type (case, spacing and
hyphen variants folded), the parsed amount and balances (unparsable values are
missing, with indicator columns), the balance changes a payment should cause, the
hour of day and the old rule's flag.  The label is isFraud exactly '1'.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.functions.amounts import is_fraud, parse_decimal
from payrank.functions.text import strip_ws
from payrank.operators.lineage import materialize
from payrank.session import scratch_path
from payrank.sources.tables import read_table

SPLIT_TIME = "2026-03-22 00:00:00"
BALANCES = ("payer_balance_before", "payer_balance_after", "payee_balance_before", "payee_balance_after")
NUMERIC = ("amount", *BALANCES)


def features(payments: DataFrame) -> DataFrame:
    """Model inputs per payment (replays are exact copies and count once)."""
    df = payments.select("tx_id", "event_time", "type", "isFraud", "step", "flagged", *NUMERIC).distinct()
    parsed = {c: parse_decimal(c) for c in NUMERIC}
    cols = {
        "type_key": F.concat(F.lit("T_"), F.regexp_replace(F.upper(strip_ws(F.coalesce("type", F.lit("")))), "[-\\s]", "_")),
        "label": is_fraud("isFraud").cast("double"),
        "hour": (F.col("step") % 24).cast("double"),
        "flag": F.coalesce(F.col("flagged") == "1", F.lit(False)).cast("double"),
    }
    for c, v in parsed.items():
        cols[f"{c}_x"] = F.coalesce(v, F.lit(0.0))
        cols[f"{c}_missing"] = v.isNull().cast("double")
    out = df.select("tx_id", "event_time", *[e.alias(n) for n, e in cols.items()])
    return out.withColumns(
        {
            "payer_gap": F.col("payer_balance_before_x") - F.col("amount_x") - F.col("payer_balance_after_x"),
            "payee_gap": F.col("payee_balance_before_x") + F.col("amount_x") - F.col("payee_balance_after_x"),
            "drains_payer": ((F.col("payer_balance_after_x") == 0) & (F.col("payer_balance_before_x") > 0)).cast("double"),
        }
    )


def earlier(payments: DataFrame) -> DataFrame:
    """Payments to learn from: those before the split time."""
    return payments.filter(F.col("event_time") < F.lit(SPLIT_TIME).cast("timestamp_ntz"))


def later(payments: DataFrame) -> DataFrame:
    """Payments to score: those from the split time on."""
    return payments.filter(F.col("event_time") >= F.lit(SPLIT_TIME).cast("timestamp_ntz"))


#: Places for hashed payment types; dirty input may hold any number of them.
TYPE_PLACES = 64

FEATURE_COLUMNS = (
    "type_vec", "hour", "flag", "payer_gap", "payee_gap", "drains_payer",
    *[f"{c}_x" for c in NUMERIC], *[f"{c}_missing" for c in NUMERIC],
)


#: Payments that one training task holds in memory and reads again in every round.
ROWS_PER_TASK = 200_000


def spread(data: DataFrame) -> DataFrame:
    """``data`` in partitions of at most about ``ROWS_PER_TASK`` rows.

    Feature files are far smaller than their rows in memory, so file sizes say little about a task's load."""
    parts = -(-data.count() // ROWS_PER_TASK)
    return data.repartition(parts, "tx_id") if parts > data.rdd.getNumPartitions() else data


def train(payments: DataFrame, model_path: str) -> PipelineModel:
    """Fit on payments before the split time and save the model.

    The training features are stored once as a table, so the model stages do not
    each recompute the replay removal and parsing."""
    data = spread(materialize(features(earlier(payments)), "fraud-train"))
    stages = [
        FeatureHasher(inputCols=["type_key"], outputCol="type_vec", numFeatures=TYPE_PLACES),
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=11),
    ]
    model = Pipeline(stages=stages).fit(data)
    model.write().save(model_path)
    return model


def score(payments: DataFrame, model_path: str) -> DataFrame:
    """Fraud score in [0, 1] for each distinct payment from the split time on,
    using the saved model."""
    model = PipelineModel.load(model_path)
    scored = model.transform(features(later(payments)))
    return scored.select("tx_id", vector_to_array("probability")[1].alias("fraud_score"))


def fraud_classifier_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the classifier; returns the training-set size and saved path."""
    path = scratch_path(spark, "fraud-model")
    payments = read_table(spark, tables_dir, "payments")
    train(payments, path)
    return features(earlier(payments)).agg(
        F.count(F.lit(1)).alias("n_train"), F.sum("label").cast("long").alias("n_fraud")
    ).withColumn("model_path", F.lit(path))


def fraud_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of later payments from a model trained on earlier ones."""
    path = scratch_path(spark, "fraud-model")
    payments = read_table(spark, tables_dir, "payments")
    train(payments, path)
    return score(payments, path)

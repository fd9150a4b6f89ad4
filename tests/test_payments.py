import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from payrank.functions.amounts import is_fraud
from payrank.plans import model_jobs, payments_jobs
from payrank.sources.tables import read_table


def test_upsert_is_idempotent_and_equals_dedup(spark, sf_dir, tmp_dir):
    payments = read_table(spark, sf_dir, "payments")
    target = os.path.join(tmp_dir, "target")
    first = payments_jobs.upsert(spark, payments, target)
    assert first.count() == first.select("tx_id").distinct().count() == payments.select("tx_id").distinct().count()
    files = sorted(first.inputFiles())
    again = payments_jobs.upsert(spark, payments, target)
    assert sorted(again.inputFiles()) == files
    want = payments_jobs.dedup(payments)
    assert again.columns == want.columns
    assert again.exceptAll(want).count() == want.exceptAll(again).count() == 0


def test_merging_never_moves_the_target(spark, sf_dir, tmp_dir):
    payments = read_table(spark, sf_dir, "payments")
    payments_jobs.upsert(spark, payments, os.path.join(tmp_dir, "target"))
    target = payments_jobs.merge_target(payments, os.path.join(tmp_dir, "target"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # the batch may be too large to copy
    try:
        plan = target.fresh(payments)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    merged_side = plan.split("SortMergeJoin")[1].split("Exchange")[-1]
    assert "Bucketed: true" in plan and "payrank_attached" in merged_side


def test_a_second_call_changes_nothing_and_new_input_starts_afresh(spark, sf_dir, tmp_dir):
    payments = read_table(spark, sf_dir, "payments")
    path = os.path.join(tmp_dir, "payments.parquet")
    payments.limit(500).write.parquet(path)
    first = sorted(payments_jobs.payments_upsert(spark, tmp_dir).inputFiles())
    assert first == sorted(payments_jobs.payments_upsert(spark, tmp_dir).inputFiles())
    payments.filter("tx_id % 2 = 0").write.mode("append").parquet(path)
    later = payments_jobs.payments_upsert(spark, tmp_dir)
    assert not set(first) & set(later.inputFiles())
    assert later.count() == spark.read.parquet(path).distinct().count()


def test_upsert_resumes_after_partial_run(spark, sf_dir, tmp_dir):
    payments = read_table(spark, sf_dir, "payments")
    target = os.path.join(tmp_dir, "target")
    early = payments.filter(F.col("ingested_at") < F.lit("2026-03-10").cast("timestamp_ntz"))
    payments_jobs.upsert(spark, early, target)
    full = payments_jobs.upsert(spark, payments, target)
    assert full.count() == payments.select("tx_id").distinct().count()


def test_validation_flags(spark, sf_dir):
    v = payments_jobs.payments_validation(spark, sf_dir)
    assert v.count() == read_table(spark, sf_dir, "payments").select("tx_id").distinct().count()
    assert v.filter("copies > 1").count() > 0
    assert v.filter("NOT type_ok").count() > 0 and v.filter("NOT amount_ok").count() > 0


def test_fraud_scores_auc(spark, sf_dir, tmp_dir):
    payments = read_table(spark, sf_dir, "payments")
    path = os.path.join(tmp_dir, "model")
    model_jobs.train(payments, path)
    scores = model_jobs.score(payments, path)
    labels = payments.dropDuplicates(["tx_id"]).select("tx_id", is_fraud("isFraud").cast("double").alias("label"))
    joined = scores.join(labels, "tx_id")
    assert joined.count() == scores.select("tx_id").distinct().count()
    assert joined.filter("label = 1").count() >= 20
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(joined)
    assert auc >= 0.85
    assert scores.filter("fraud_score < 0 OR fraud_score > 1").count() == 0

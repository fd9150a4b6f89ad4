from payrank.plans import model_jobs


def test_training_rows_are_spread_over_tasks(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(model_jobs, "ROWS_PER_TASK", 100)
    spark.range(2000).withColumnRenamed("id", "tx_id").coalesce(1).write.parquet(f"{tmp_dir}/rows")
    found = model_jobs.spread(spark.read.parquet(f"{tmp_dir}/rows"))
    sizes = found.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 2000 and max(sizes) < 200


def test_few_training_rows_stay_where_they_are(spark):
    rows = spark.range(100).withColumnRenamed("id", "tx_id").coalesce(1)
    assert model_jobs.spread(rows).rdd.getNumPartitions() == 1

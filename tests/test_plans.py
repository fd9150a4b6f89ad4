"""Plan checks: pruning reaches the scan, aggregation is partial before the shuffle,
Python runs only in the HTML pass, and top-k avoids a full sort."""

from payrank.plans import fraud_jobs, link_jobs, rank_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_means_read_two_columns_and_combine_map_side(spark, sf_dir):
    plan = _plan(fraud_jobs.fraud_mean_amount(spark, sf_dir))
    assert "ReadSchema: struct<amount:string,isFraud:string>" in plan
    assert "partial_avg" in plan
    assert "Python" not in plan


def test_ranking_reads_two_columns(spark, sf_dir):
    plan = _plan(fraud_jobs.fraud_type_ranking(spark, sf_dir))
    assert "ReadSchema: struct<type:string,isFraud:string>" in plan
    assert "partial_count" in plan


def test_python_only_in_link_pass(spark, sf_dir):
    plan = _plan(link_jobs.page_links(spark, sf_dir))
    assert plan.count("MapInArrow") == 1 and "BatchEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_top_pages_use_limited_sort(spark, sf_dir):
    plan = _plan(rank_jobs.pagerank_top_pages(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan


def _capture(monkeypatch, module, name, plans, which):
    original = getattr(module, name)
    calls = [0]

    def wrapped(df, *args, **kwargs):
        calls[0] += 1
        if calls[0] == which:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original(df, *args, **kwargs)

    monkeypatch.setattr(module, name, wrapped)


def test_pagerank_round_moves_no_edges(spark, sf_dir, monkeypatch):
    import payrank.operators.pagerank as pr

    plans = []
    # Edge table, vertex table, then round 1's ranks.
    _capture(monkeypatch, pr, "bucketed", plans, 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rank_jobs.pagerank_step(spark, sf_dir)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = plans[0]
    assert "Bucketed: true" in plan and "pagerank_edges" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_page_lookups_never_move_the_bodies(spark, sf_dir):
    from payrank.sources.page_store import page_store

    store = page_store(spark, f"{sf_dir}/web_pages.parquet")
    wanted = spark.createDataFrame([("http://a/", 1)], "url string, fetch_id bigint")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # the frontier may be too large to copy
    try:
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (store.parse(wanted), store.find(wanted.select("url")))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for plan in plans:
        lines = plan.splitlines()
        assert any("SortMergeJoin" in line for line in lines)
        scan = next(k for k, line in enumerate(lines) if "Bucketed: true" in line)
        # an exchange printed before the scan may still belong to the other side of the join
        assert not [line for line in lines[:scan] if "Exchange" in line and _is_above(lines, line, scan)]
    assert "html" in plans[0] and "html" not in plans[1]


def test_page_lookups_stay_in_place_with_more_shuffle_partitions(spark, sf_dir):
    from payrank.sources.page_store import page_store

    store = page_store(spark, f"{sf_dir}/web_pages.parquet")
    wanted = spark.createDataFrame([("http://a/", 1)], "url string, fetch_id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", str(5 * store.buckets))
    try:
        plan = _plan(store.parse(wanted))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", before)
    lines = plan.splitlines()
    scan = next(k for k, line in enumerate(lines) if "Bucketed: true" in line)
    assert not [line for line in lines[:scan] if "Exchange" in line and _is_above(lines, line, scan)]


def _is_above(lines, line, scan):
    """Whether the operator of ``line`` leads down to the scan: nothing in between starts further left."""
    first = lines.index(line)
    start = len(line) - len(line.lstrip(" :+-"))
    return all(len(x) - len(x.lstrip(" :+-")) > start for x in lines[first + 1:scan + 1])

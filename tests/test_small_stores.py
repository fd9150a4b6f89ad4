import datetime as dt
import os

import pandas as pd
import pyarrow as pa

from payrank.operators import links
from payrank.operators.links import parse_pages
from payrank.sources.page_store import page_store


def _ts(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


# Made-up fetches: same-day refetches, a tie in fetch time, a URL first fetched
# after one of the run dates, and a fetch exactly at midnight.
FETCHES = [
    (1, "https://a.example/", _ts(1, 8), 200, "t", "<a href='/x'>"),
    (2, "https://a.example/", _ts(1, 20), 404, "t", None),
    (3, "https://a.example/", _ts(3, 9), 200, "t", "<a href='/y'>"),
    (4, "https://b.example/", _ts(2, 5), 200, "t", "b"),
    (5, "https://b.example/", _ts(2, 5), 200, "t", "b2"),
    (6, "https://c.example/", _ts(4, 0), 200, "t", "c"),
]
SCHEMA = "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, content_type string, html string"


def test_page_store_answers_as_of_a_day(spark, tmp_dir):
    path = os.path.join(tmp_dir, "web_pages.parquet")
    spark.createDataFrame(FETCHES, SCHEMA).write.parquet(path)
    store = page_store(spark, path)
    urls = [f"https://{h}.example/" for h in "abcx"]
    wanted = spark.createDataFrame([(dt.date(2026, 3, d), u) for d in (1, 2, 3, 9) for u in urls], "run_date date, url string")
    got = {(r["run_date"].day, r["url"][8]): r["fetch_id"] for r in store.find(wanted, as_of="run_date").collect()}
    assert got == {
        (1, "a"): 2, (1, "b"): None, (1, "c"): None, (2, "a"): 2, (2, "b"): 5, (2, "c"): None,
        (3, "a"): 3, (3, "b"): 5, (3, "c"): None, (9, "a"): 3, (9, "b"): 5, (9, "c"): 6,
        **{(d, "x"): None for d in (1, 2, 3, 9)},
    }
    latest = {r["url"][8]: r["fetch_id"] for r in store.find(wanted.select("url").distinct()).collect()}
    assert latest == {"a": 3, "b": 5, "c": 6, "x": None}
    # a second call finds the same store; new files start a new one
    assert page_store(spark, path).pages.inputFiles() == store.pages.inputFiles()
    spark.createDataFrame([(7, "https://a.example/", _ts(9), 200, "t", "z")], SCHEMA).write.mode("append").parquet(path)
    again = page_store(spark, path)
    assert again.find(wanted.filter("url like '%a.example/'")).first()["fetch_id"] == 7


PAY_SCHEMA = (
    "tx_id bigint, step int, event_time timestamp_ntz, ingested_at timestamp_ntz, type string, amount string, "
    "payer string, payer_balance_before string, payer_balance_after string, payee string, "
    "payee_balance_before string, payee_balance_after string, isFraud string, flagged string"
)


def _pay(tx, event, ingested, fraud="0"):
    return (tx, 1, event, ingested, "TRANSFER", "10.00", "C1", None, None, "C2", None, None, fraud, "0")


def test_hourly_stream_counts_replays_once_and_keeps_late_rows(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    # Made-up payments: tx 2 is replayed in the next file, tx 4 arrives four days late.
    files = [
        [_pay(1, _ts(5, 10, 5), _ts(5, 10, 6)), _pay(2, _ts(5, 10, 30), _ts(5, 10, 31), "1")],
        [_pay(2, _ts(5, 10, 30), _ts(6, 1)), _pay(3, _ts(7, 9), _ts(7, 9, 1))],
        [_pay(6, _ts(9, 10, 45), _ts(9, 10, 45))],
        [_pay(4, _ts(5, 10, 45), _ts(9, 10, 45), "1"), _pay(5, _ts(7, 9, 30), _ts(9, 12))],
    ]
    for i, rows in enumerate(files):
        stage = os.path.join(tmp_dir, f"stage-{i}")
        spark.createDataFrame(rows, PAY_SCHEMA).coalesce(1).write.parquet(stage)
        part = [f for f in os.listdir(stage) if f.startswith("part-")][0]
        os.makedirs(landing, exist_ok=True)
        os.rename(os.path.join(stage, part), os.path.join(landing, f"arrival-{i:03d}.parquet"))
    from payrank.streaming import payments_stream

    out = payments_stream.hourly_fraud_counts_stream(
        spark, landing, os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt"))
    assert dict(out.dtypes)["window_start"] == "timestamp_ntz"
    got = {r["window_start"]: (r["n_payments"], r["fraud_payments"]) for r in out.collect()}
    assert got == {_ts(5, 10): (3, 2), _ts(7, 9): (2, 0), _ts(9, 10): (1, 0)}


def test_csv_stream_uses_headers_from_earlier_batches(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    schema = "line_id bigint, file_name string, line_no int, line string"
    # Made-up landed lines: file b's header arrives one batch before its records.
    files = [
        [(1, "a.csv", 1, "type,amount,isFraud"), (2, "a.csv", 2, "TRANSFER,5,1"), (3, "b.csv", 1, "isFraud,amount,type")],
        [(4, "b.csv", 2, "0, 7 ,PAYMENT"), (5, "b.csv", 3, "1,bad,DEBIT"), (6, "a.csv", 3, "  ")],
    ]
    for i, rows in enumerate(files):
        stage = os.path.join(tmp_dir, f"stage-{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(stage)
        part = [f for f in os.listdir(stage) if f.startswith("part-")][0]
        os.makedirs(landing, exist_ok=True)
        os.rename(os.path.join(stage, part), os.path.join(landing, f"arrival-{i:03d}.parquet"))
    from payrank.streaming import payments_stream

    out_dir = os.path.join(tmp_dir, "out")
    typed = payments_stream.ingest_csv_stream(spark, landing, out_dir, os.path.join(tmp_dir, "ckpt"))
    got = {(r["file_name"], r["line_no"]): (r["type"], r["amount"], r["is_fraud"], r["bad_amount"]) for r in typed.collect()}
    assert got == {
        ("a.csv", 2): ("TRANSFER", 5.0, True, False),
        ("b.csv", 2): ("PAYMENT", 7.0, False, False),
        ("b.csv", 3): ("DEBIT", None, True, True),
    }
    assert [(r["file_name"], r["line_no"]) for r in spark.read.parquet(f"{out_dir}/quarantine").collect()] == [("b.csv", 3)]


def test_pages_are_parsed_a_few_at_a_time():
    page = "<a href='/x'>" + "x" * 100_000
    pages = pd.DataFrame({"url": "https://a.example/", "status": 200, "html": [page] * 100 + [None] + [page * 30]})
    parsed = list(links._parse_batches([pages], ["url"]))
    assert max(map(len, parsed[:-1])) < 25 and len(parsed[-1]) == 1
    assert [len(h) for part in parsed for h in part["hrefs"]] == [1] * 100 + [0, 30]


def test_few_pages_of_a_batch_leave_arrow_at_a_time():
    batch = pa.record_batch({"url": [f"https://a.example/{k}" for k in range(1000)], "html": ["<a href='/x'>"] * 1000})
    frames = list(links._in_small_frames([batch, batch.slice(0, 0), batch.slice(990)]))
    assert max(map(len, frames)) <= 256
    assert [u for f in frames for u in f["url"]] == [*batch["url"].to_pylist(), *batch["url"].to_pylist()[990:]]

import pytest

from payrank.operators import fraud, pairs
from payrank.plans import csv_jobs, fraud_jobs
from payrank.sources.csv_lines import parse_records
from payrank.sources.pair_lines import parse_pairs

# A small landed CSV file with odd rows, made up for the test: a bad amount, a short
# row, an extra field, a blank line, an empty type, a '1.0' flag, a quoted type and
# an empty amount.
DIRTY_CSV = [
    "type,amount,isFraud",
    "TRANSFER,100,1",
    "CASH_OUT,abc,1",
    "PAYMENT,30",
    "PAYMENT,10,0,extra",
    "",
    ",50,1",
    "DEBIT,20,1.0",
    '"A,""B""",60,1',
    "PAYMENT,,0\r",
]


def _lines(spark, rows, name="landing/f.csv"):
    data = [(i, name, i + 1, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, file_name string, line_no int, line string")


def test_dirty_csv_lenient_means_and_ranking(spark):
    lines = _lines(spark, DIRTY_CSV)
    records = parse_records(lines)
    means = {r["class"]: (r["avg_amount"], r["n_rows"]) for r in fraud.mean_amount_by_class(records).collect()}
    assert means == {"fraud_amount": (70.0, 3), "normal_amount": (20.0, 3)}
    ranking = [tuple(r) for r in fraud.rank_fraud_types(records).orderBy("position").collect()]
    assert ranking == [(1, "", 1), (2, 'A,"B"', 1), (3, "CASH_OUT", 1), (4, "TRANSFER", 1)]


def test_dirty_csv_strict_means_fail(spark):
    records = parse_records(_lines(spark, DIRTY_CSV))
    with pytest.raises(Exception):
        fraud.mean_amount_by_class(records, on_error="fail").collect()


def test_header_only_file(spark):
    lines = _lines(spark, ["type,amount,isFraud"])
    assert fraud.mean_amount_by_class(parse_records(lines)).count() == 0
    report = [r["line"] for r in fraud_jobs.fraud_report_lines(parse_records(lines)).orderBy("line_no").collect()]
    assert report[2].endswith(": 0.00") and report[3].endswith(": 0.00")
    summary = csv_jobs.file_summary(lines).collect()
    assert [tuple(r) for r in summary] == [("landing/f.csv", 0, 0, 0, 0)]


def test_file_summary_counts(spark):
    row = csv_jobs.file_summary(_lines(spark, DIRTY_CSV)).first()
    assert (row["data_rows"], row["blank_lines"], row["bad_amount_rows"], row["fraud_rows"]) == (8, 1, 2, 4)


def test_header_order_and_bom(spark):
    # A header in another order, led by a byte-order mark before its first name.
    lines = _lines(spark, ["﻿step,isFraud,amount,type", "1,1,5.5,TRANSFER", "2,0,7,PAYMENT"])
    typed = {r["line_no"]: (r["type"], r["amount"], r["is_fraud"]) for r in csv_jobs.typed_records(lines).collect()}
    assert typed == {2: ("TRANSFER", 5.5, True), 3: ("PAYMENT", 7.0, False)}


def test_amount_pair_lines(spark):
    out = {r["line_no"]: r["line"] for r in csv_jobs.amount_pair_lines(_lines(spark, DIRTY_CSV)).collect()}
    assert out[2] == "fraud_amount\t100.0" and out[4] == "normal_amount\t30.0"
    assert 3 not in out and 10 not in out
    types = {r["line_no"]: r["line"] for r in csv_jobs.type_pair_lines(_lines(spark, DIRTY_CSV)).collect()}
    assert types == {2: "fraud_type_TRANSFER\t1", 3: "fraud_type_CASH_OUT\t1", 7: "fraud_type_\t1",
                     9: 'fraud_type_A,"B"\t1'}


def _pairs(spark, lines):
    df = spark.createDataFrame([(i, "part", l) for i, l in enumerate(lines)], "line_id bigint, part_file string, line string")
    return parse_pairs(df)


def test_key_value_reducers(spark):
    p = _pairs(spark, ["fraud_amount\t10", "fraud_amount\t30", "fraud_amount\tx", "other\t5"])
    assert [tuple(r) for r in pairs.amount_means(p).collect()] == [("fraud_amount", 20.0, 2)]
    p = _pairs(spark, ["fraud_type_A\t1", "fraud_type_A\t2", "fraud_type_B\t1", "fraud_type_B\t1.5", "notab", " \t\r"])
    assert [tuple(r) for r in pairs.type_counts(p).orderBy("position").collect()] == [(1, "A", 3), (2, "B", 1)]
    assert [r["line"] for r in pairs.type_count_lines(p).orderBy("position").collect()] == ["B\t1", "A\t3"]


def test_pair_parse_keeps_inner_tabs(spark):
    # Outer tabs are white space and go before the split.
    p = _pairs(spark, ["  k\tv\tw  ", "k2\t", "\tv3", "none", "k4\t x", " \t"])
    assert sorted((r["key"], r["value"]) for r in p.collect()) == [("k", "v\tw"), ("k4", " x")]

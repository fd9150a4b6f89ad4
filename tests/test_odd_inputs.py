"""Inputs that are legal but unusual: odd markup, very long fields, other time zones."""

from datetime import datetime

from pyspark.sql import functions as F

from payrank.functions.html_links import anchor_hrefs
from payrank.functions.times import as_utc, micros_utc
from payrank.sources.csv_lines import csv_fields, headerless_records, parse_records


def test_unknown_marked_sections_keep_other_links():
    # deliberately broken markup, made up for the test
    assert anchor_hrefs('<a href="/a">x</a><![x[ z ]]><a href="/b"><![ if ]><a href="/c">') == ["/a", "/b", "/c"]


def test_very_long_quoted_field(spark):
    rows = spark.range(1).select(csv_fields(F.concat(F.lit('a,"'), F.repeat(F.lit('x,""'), 50_000), F.lit('",b'))).alias("f"))
    fields = rows.first()["f"]
    assert fields[0] == "a" and fields[2] == "b" and len(fields[1]) == 150_000


def test_files_without_header_are_kept_aside(spark):
    lines = spark.createDataFrame(
        [("a", 1, 1, "type,amount,isFraud"), ("a", 2, 2, "DEBIT,1,0"), ("b", 2, 3, "DEBIT,2,0")],
        "file_name string, line_no int, line_id long, line string")
    assert [r["amount"] for r in parse_records(lines).collect()] == ["1"]
    assert [r["record"] for r in headerless_records(lines).collect()] == ["DEBIT,2,0"]


def test_zoneless_times_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on this day
        times = spark.createDataFrame([(datetime(2026, 3, 8, 2, 30, 0, 5),)], "t timestamp_ntz")
        row = times.select(micros_utc("t").alias("m"), F.unix_micros(as_utc("t")).alias("u")).first()
        assert row["m"] == row["u"] == 1772937000000005
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

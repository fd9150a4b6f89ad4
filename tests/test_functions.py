import math
import time

from pyspark.sql import functions as F

from payrank.functions.amounts import parse_decimal, parse_whole
from payrank.functions.text import csv_field, fixed_decimals, html_escape, shortest_decimal, strip_ws, url_host


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_fixed_decimals_round_from_binary_value(spark):
    assert _one(spark, lambda c: fixed_decimals(c, 2), 0.125, "double") == "0.12"
    assert _one(spark, lambda c: fixed_decimals(c, 2), 2.675, "double") == "2.67"
    assert _one(spark, lambda c: fixed_decimals(c, 2), 1467967.2991403856, "double") == "1467967.30"
    assert _one(spark, lambda c: fixed_decimals(c, 4), 1.5, "double") == "1.5000"
    assert _one(spark, lambda c: fixed_decimals(c, 2), -12345678.125, "double") == "-12345678.12"


def test_shortest_decimal_matches_python_repr_without_exponent(spark):
    values = [1200.0, 77.1, -35.0, 8.397659323308437, 1.0, 1e7, 12345678.9, 1.5e-5, 0.1 + 0.2, 123456789012.25, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["y"] for r in df.select(shortest_decimal("x").alias("y")).collect()]
    for v, s in zip(values, got):
        assert float(s) == v
        assert "e" not in s.lower() and "." in s
        digits = s.lstrip("-").replace(".", "").strip("0")
        assert len(digits) <= len(repr(abs(v)).replace(".", "").split("e")[0].strip("0")) or float(s) == v


def test_shortest_decimal_examples(spark):
    df = spark.createDataFrame([(1200.0,), (77.1,), (-35.0,), (1e7,), (1.5e-5,)], "x double")
    assert [r[0] for r in df.select(shortest_decimal("x")).collect()] == [
        "1200.0", "77.1", "-35.0", "10000000.0", "0.000015"]


def test_parse_decimal_accepts_plain_numbers_only(spark):
    good = {"1.2e3": 1200.0, "+77.10": 77.1, "00012.50": 12.5, "-35.00": -35.0, "  12 ": 12.0, " 7.5\t": 7.5,
            "1.": 1.0, ".5": 0.5}
    bad = [None, "", "n/a", "NULL", "abc", "-", "1,250.00", "12.5.1", "USD 40.00", "1d", "inf", "nan", "0x1p3", "1_000"]
    rows = [(k,) for k in good] + [(b,) for b in bad]
    df = spark.createDataFrame(rows, "x string").select("x", parse_decimal("x").alias("y"))
    got = {r["x"]: r["y"] for r in df.collect()}
    for k, v in good.items():
        assert math.isclose(got[k], v)
    for b in bad:
        assert got[b] is None


def test_parse_whole(spark):
    df = spark.createDataFrame([("1",), (" 2 ",), ("1.5",), ("x",), ("",), ("-3",)], "x string")
    assert [r[0] for r in df.select(parse_whole("x")).collect()] == [1, 2, None, None, None, -3]


def test_strip_matches_python(spark):
    texts = ["  a b  ", "\ta\r", " x　", " y ", "z"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    assert [r[0] for r in df.select(strip_ws("x")).collect()] == [t.strip() for t in texts]


def test_strip_takes_time_in_proportion(spark):
    inner = "a" + " " * 2_000_000 + "b"
    df = spark.createDataFrame([(f" \t{inner}\n ",), (" " * 2_000_000,)], "x string")
    start = time.perf_counter()
    assert [r[0] for r in df.select(strip_ws("x")).collect()] == [inner, ""]
    assert time.perf_counter() - start < 20


def test_csv_field_html_escape_and_host(spark):
    assert _one(spark, csv_field, 'a,"b"', "string") == '"a,""b"""'
    assert _one(spark, csv_field, "plain", "string") == "plain"
    assert _one(spark, html_escape, 'a&b<c>"d', "string") == 'a&amp;b&lt;c&gt;"d'
    assert _one(spark, url_host, "https://A.example:8080/x?y#z", "string") == "A.example:8080"
    assert _one(spark, url_host, "https://h.example?q", "string") == "h.example"

"""CSV lines that arrive before their file's header."""

from payrank.streaming.payments_stream import ingest_csv_stream

LINES = "line_id long, file_name string, line_no int, line string"


def test_lines_wait_for_their_header(spark, tmp_dir):
    arrivals = [
        [(2, "a.csv", 2, "DEBIT,2,0"), (11, "b.csv", 1, "amount,type,isFraud"), (12, "b.csv", 2, "5,CASH_IN,0")],
        [(3, "a.csv", 3, "DEBIT,n/a,1"), (21, "c.csv", 2, "1,2,3")],
        [(1, "a.csv", 1, "type,amount,isFraud"), (4, "a.csv", 4, "TRANSFER,4,1")],
        [(5, "a.csv", 5, "DEBIT,6,0")],
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/landing")
        found = ingest_csv_stream(spark, f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    assert sorted((r["file_name"], r["line_no"], r["type"], r["amount"]) for r in found.collect()) == [
        ("a.csv", 2, "DEBIT", 2.0), ("a.csv", 3, "DEBIT", None), ("a.csv", 4, "TRANSFER", 4.0),
        ("a.csv", 5, "DEBIT", 6.0), ("b.csv", 2, "CASH_IN", 5.0)]
    waiting = spark.read.parquet(f"{tmp_dir}/out/waiting").filter("file_name = 'c.csv'")
    assert waiting.count() == 1

"""Sums over earlier events against a plain count, with one payer holding half the rows."""

import datetime as dt
import random

from payrank.operators.history import MINUTE, sums_before
from payrank.plans import feature_jobs

# Made-up payments; half of them by C1, many at the same instant or exactly a day apart.
SCHEMA = ("tx_id bigint, payer string, payee string, event_time timestamp_ntz, ingested_at timestamp_ntz, amount string, isFraud string")


def made_up_payments():
    draw = random.Random(4)
    start = dt.datetime(2026, 3, 1)
    rows = []
    for k in range(900):
        at = start + dt.timedelta(minutes=draw.choice([0, 1, 1440, 1441, 2880, draw.randint(0, 5000)]), microseconds=draw.choice([0, 0, 1, 59_999_999]))
        payer = "C1" if k % 2 else draw.choice(["C2", "C3", "", None, f"C{k}"])
        late = dt.timedelta(minutes=draw.choice([-5, 0, 1, 3000]))
        rows.append((k, payer, draw.choice(["M1", "M1", "M2", None]), at, at + late, draw.choice(["1.5", " 2e2 ", "n/a", None, "-3"]), draw.choice("01")))
    return [*rows, *rows[:40]]


def test_activity_of_the_day_before(spark):
    rows = made_up_payments()
    found = {r["tx_id"]: (r["n_earlier"], r["amount_earlier"]) for r in
             feature_jobs.activity_before(spark.createDataFrame(rows, SCHEMA)).collect()}
    value = {"1.5": 1.5, " 2e2 ": 200.0, "-3": -3.0}
    day, once = dt.timedelta(days=1), list({r[0]: r for r in rows}.values())
    for r in once:
        earlier = [value.get(o[5], 0.0) for o in once if r[1] is not None and o[1] == r[1] and r[3] - day <= o[3] < r[3]]
        assert found.pop(r[0]) == (len(earlier), sum(earlier))
    assert not found


def test_payee_history(spark):
    rows = made_up_payments()
    found = {r[0]: tuple(r)[1:] for r in feature_jobs.payee_history(spark.createDataFrame(rows, SCHEMA)).collect()}
    once = list({r[0]: r for r in rows}.values())
    for r in once:
        known = [o for o in once if o[0] != r[0] and r[2] is not None and o[2] == r[2] and o[4] < r[3]]
        same = [o for o in known if o[1] is not None and o[1] == r[1]]
        assert found.pop(r[0]) == (len(known), sum(o[6] == "1" for o in known), len(same))
    assert not found


def test_small_amounts_survive_large_ones(spark):
    events = spark.createDataFrame([("a", 0, 1e18), ("a", 10 * MINUTE, 0.25)], "k string, at long, x double")
    moments = spark.createDataFrame([(1, "a", 11 * MINUTE), (2, "a", 0)], "id long, k string, at long")
    got = {r["id"]: r["x"] for r in sums_before(events, moments, ["k"], ["x"], span=5 * MINUTE).collect()}
    assert got == {1: 0.25, 2: 0.0}

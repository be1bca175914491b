"""The exploitation forecast against a plain count, and against what happened."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cvelake import table_queries as tq
from cvelake.operators.history import checkpointed
from cvelake.plans.forecast import HALF_TRUSTED, exploitation_forecast

START, WEEK = datetime(2024, 1, 1), timedelta(days=7)
SCHEMA = "cve_id string, seq long, path string, observed_date timestamp, value string"


def observed(spark, rows):
    """Rows of (record, day, value) as observations."""
    return spark.createDataFrame([(c, i, c, START + timedelta(days=day), v) for i, (c, day, v) in enumerate(rows)], SCHEMA)


def results(df):
    return {r["cve_id"]: (r["probability"], r["became_active"]) for r in df.collect()}


def test_shares_by_hand(spark):
    # Three weeks up to day 21: "a" is exploited in the second, "d" after the cut, "e" appears after it.
    rows = [("a", 6, "poc"), ("a", 10, "active"), ("b", 6, "poc"), ("c", 6, "none"), ("d", 6, " None "), ("d", 22, "active"),
            ("e", 23, "none"), ("f", 20, "Active"), ("b", 29, "active")]
    got = results(exploitation_forecast(observed(spark, rows), START + timedelta(days=28), START + timedelta(days=21), WEEK))
    # At the end of week 1: a, b (poc), c, d (none); of week 2: b, c, d. One of these seven was exploited within a week.
    overall = 1 / 7
    poc = (1 + HALF_TRUSTED * overall) / (3 + HALF_TRUSTED)
    none = HALF_TRUSTED * overall / (4 + HALF_TRUSTED)
    want = {"b": ((1 + HALF_TRUSTED * poc) / (3 + HALF_TRUSTED), False), "c": (HALF_TRUSTED * none / (4 + HALF_TRUSTED), False),
            "d": (HALF_TRUSTED * none / (4 + HALF_TRUSTED), True),
            "f": (overall, False)}
    assert got.keys() == want.keys()
    for name, (probability, became) in want.items():
        assert abs(got[name][0] - probability) < 1e-12 and got[name][1] is became


def test_edges_of_time(spark):
    rows = [("a", 0, "none"), ("a", 7, "active"), ("b", 0, "none"), ("b", 14, "active"), ("c", 7, "none"), ("c", 15, "active")]
    found = observed(spark, rows)
    at_seven = results(exploitation_forecast(found, START + timedelta(days=14), None, WEEK))
    assert {k: v[1] for k, v in at_seven.items()} == {"b": True, "c": False}
    assert {v[1] for v in results(exploitation_forecast(found, START + timedelta(days=13), START + WEEK, WEEK)).values()} == {None}
    assert exploitation_forecast(found.limit(0), START, None, WEEK).count() == 0
    assert results(exploitation_forecast(found, START + WEEK, START, WEEK)) == {"a": (0.0, True), "b": (0.0, False)}


def test_forecast_of_the_stored_history(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = checkpointed(tq.exploitation_observations(spark, folder))
    newest = spark.read.parquet(f"{folder}/revisions.parquet").agg(F.max("commit_ts")).first()[0]
    cut = newest - timedelta(days=90)
    got = results(exploitation_forecast(found, newest))
    rows = found.select("cve_id", "observed_date", "value").collect()
    early = {r["cve_id"] for r in rows if r["observed_date"] <= cut}
    gone = {r["cve_id"] for r in rows if r["observed_date"] <= cut and r["value"] == "active"}
    hit = {r["cve_id"] for r in rows if r["observed_date"] > cut and r["value"] == "active"}
    assert {k: v[1] for k, v in got.items()} == {k: k in hit for k in early - gone}
    # Later observations don't change the forecast.
    before = results(exploitation_forecast(found.filter(F.col("observed_date") <= cut), newest))
    assert {k: v[0] for k, v in before.items()} == {k: v[0] for k, v in got.items()}

    share = sum(y for _, y in got.values()) / len(got)
    error = sum((p - y) ** 2 for p, y in got.values()) / len(got)
    assert error <= 1.05 * share * (1 - share)
    yes, no = ([p for p, y in got.values() if y is side] for side in (True, False))
    ranked = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    assert ranked >= 0.6

"""Hand-worked cases for the rules that are easy to get wrong."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cvelake.operators import history as H
from cvelake.operators import lifecycle as L
from cvelake.operators import normalize as N
from tests.conftest import collect

# A made-up record exercising merged containers, free-text weaknesses, empty and
# duplicate score blocks, explicit SSVC options and a KEV listing.
RECORD = {
    "cveMetadata": {"cveId": "CVE-2024-0001", "state": "PUBLISHED",
                    "datePublished": "2024-01-01T23:30:00-05:00", "dateUpdated": "2024-01-10T08:00:00.123Z"},
    "containers": {
        "cna": {
            "affected": [{"product": "widget"}, {"product": "widget"}, {}],
            "problemTypes": [{"descriptions": [{"description": "CWE-436 as text"},
                                               {"cweId": "CWE-79", "description": "first"}]}],
            "metrics": [{"cvssV3_1": {"version": "3.1", "baseScore": 9.8, "baseSeverity": "CRITICAL",
                                      "vectorString": "CVSS:3.1/AV:N/AC:L/PR:N/UI:N"}, "cvssV2_0": {}},
                        {"other": {"type": "note", "content": {"options": "free text"}}}]},
        "adp": [{
            "affected": [{"vendor": "Acme", "product": "widget"}],
            "problemTypes": [{"descriptions": [{"cweId": "CWE-79", "description": "second"},
                                               {"cweId": "CWE-436", "description": "filled in"}]}],
            "metrics": [
                {"cvssV4_0": {"version": "4.0", "baseScore": 7.1, "baseSeverity": "HIGH",
                              "vectorString": "CVSS:4.0/AV:A/AC:L/AT:P/PR:N/UI:P"}},
                {"other": {"type": "ssvc", "content": {"timestamp": "2024-01-05T00:00:00Z", "options": [
                    {"Exploitation": "poc"}, {"Automatable": "no"}, {"Technical Impact": "total"}]}}}]},
            {"metrics": [
                {"other": {"type": "ssvc", "content": {"options": [{"Exploitation": "active"}]}}},
                {"other": {"type": "kev", "content": {"dateAdded": "2024-01-09",
                                                      "reference": "https://example.org/kev"}}}]}],
    },
}
PATH = "2024/0xxx/CVE-2024-0001.json"


@pytest.fixture(scope="module")
def records(spark):
    files = spark.createDataFrame([(PATH, json.dumps(RECORD))], "path string, content string")
    return N.winning_records(files).cache()


def _doc(cid, exploitation=None, extra_options=(), metrics=None):
    options = ([{"Exploitation": exploitation}] if exploitation is not None else []) + list(extra_options)
    adp_metrics = metrics if metrics is not None else (
        [{"other": {"type": "ssvc", "content": {"options": options}}}] if options else [])
    return json.dumps({"cveMetadata": {"cveId": cid, "datePublished": "2024-01-03T00:00:00Z"},
                       "containers": {"adp": [{"metrics": adp_metrics}]}})


def test_bad_inputs_are_skipped(spark):
    good = _doc("CVE-2024-1000", "none")
    rows = [
        ("2024/1xxx/CVE-2024-1000.json", good),
        ("2024/1xxx/CVE-2024-1001.json", good[:-5]),                       # truncated
        ("2024/1xxx/CVE-2024-1002.json", good.replace('"', "'")),          # single quotes
        ("2024/1xxx/CVE-2024-1003.json", None),                            # deleted
        ("docs/x.json", good),                                             # not a record path
        ("2024/1xxx/CVE-2024-1004.json", "﻿" + good.replace("1000", "1004")),  # byte-order mark
        ("2024/1xxx/CVE-2024-1005.json", good + "garbage"),                # trailing text
        ("2024/1xxx/CVE-2024-1006.json", '{"cveMetadata": "x", "containers": []}'),  # wrong shape
        ("2024/1xxx/cve-2024-1007.json", good),                            # lower-case name
    ]
    files = spark.createDataFrame(rows, "path string, content string")
    got = sorted(r["path"] for r in N.parse_records(files.filter(F.col("path").rlike("^2024"))).collect())
    assert got == ["2024/1xxx/CVE-2024-1000.json", "2024/1xxx/CVE-2024-1004.json", "2024/1xxx/cve-2024-1007.json"]
    snap = {r["cve_id"] for r in N.record_snapshot(files, "s", None).collect()}
    assert snap == {"CVE-2024-1000", "CVE-2024-1004"}


def test_explicit_null_and_missing_id(spark):
    doc = _doc("", "poc", extra_options=[{"Exploitation": None}])
    revs = spark.createDataFrame([(1, "a" * 40, dt.datetime(2024, 1, 1), "2024/1xxx/CVE-2024-2000.json", doc)],
                                 "seq long, commit_sha string, commit_ts timestamp, path string, content string")
    obs = collect(N.exploitation_observations(N.resolve_record_ids(revs)))
    assert [(o["cve_id"], o["value"]) for o in obs] == [("CVE-2024-2000", "poc")]
    assert N.record_snapshot(revs.select("path", "content"), "s", None).count() == 0
    with_id = revs.withColumn("content", F.lit(_doc("CVE-2024-2000", "poc", extra_options=[{"Exploitation": None}])))
    assert collect(N.ssvc_decisions(N.winning_records(with_id.select("path", "content"))))[0]["exploitation"] is None


def test_score_ties_and_versions(spark):
    def block(v, s):
        return {"version": v, "baseScore": s} if v else {"baseScore": s}
    doc = json.dumps({"cveMetadata": {"cveId": "CVE-2024-3000"}, "containers": {
        "cna": {"metrics": [{"cvssV3_1": block("3.1", 5.0)}, {"cvssV3_1": block("3.1", "9.0")}]},
        "adp": [{"metrics": [{"cvssV3_1": block("3.1", 9.9)}]}]}})
    doc2 = json.dumps({"cveMetadata": {"cveId": "CVE-2024-3001"}, "containers": {
        "cna": {"metrics": [{"cvssV4_0": block(None, 8.0), "cvssV2_0": block("2.0", 4.0)}]}}})
    files = spark.createDataFrame([("2024/3xxx/CVE-2024-3000.json", doc), ("2024/3xxx/CVE-2024-3001.json", doc2)],
                                  "path string, content string")
    prim = {(r["cve_id"], r["base_score"]) for r in N.primary_cvss(N.winning_records(files)).filter("is_primary").collect()}
    assert prim == {("CVE-2024-3000", 5.0), ("CVE-2024-3001", 4.0)}


def test_shared_id_in_one_commit(spark):
    a = _doc("CVE-2024-4000", "poc")
    b = _doc("CVE-2024-4000", "active")
    ts = dt.datetime(2024, 1, 1)
    revs = spark.createDataFrame([(1, "c" * 40, ts, "2024/4xxx/CVE-2024-4000.json", a),
                                  (1, "c" * 40, ts, "2024/4xxx/CVE-2024-4999.json", b),
                                  (2, "d" * 40, ts, "2024/4xxx/CVE-2024-4999.json", b)],
                                 "seq long, commit_sha string, commit_ts timestamp, path string, content string")
    hist = collect(H.detect_transitions(N.exploitation_observations(N.resolve_record_ids(revs))))
    assert [(h["seq"], h["value"], h["previous_value"]) for h in hist] == [(1, "poc", None)]
    snap = collect(N.record_snapshot(H.snapshot_as_of(revs, 2), "s", None))
    assert [(s["cve_id"], s["exploitation"]) for s in snap] == [("CVE-2024-4000", "active")]


# (name, [(state, day), ...], transitions, censored, none->active, poc->active, publish->active); day of January 2024.
HISTORIES = [
    ("escalation", [("none", 3), ("none", 4), ("poc", 5), ("active", 10)], 3, False, 7, 5, 7),
    ("never active", [("none", 3), ("poc", 5)], 2, False, None, None, None),
    ("gap", [("none", 3), (None, 4), ("none", 5)], 1, False, None, None, None),
    ("active before publication", [("active", 1)], 1, True, None, None, 0),
    ("first seen as poc", [("poc", 4), ("active", 9)], 2, True, None, 5, 6),
    ("downgrade", [("active", 5), ("poc", 8)], 2, True, None, None, 2),
    ("same-day downgrade", [("active", 5), ("poc", 5)], 2, True, None, 0, 2),
    ("oscillation", [("none", 3), ("active", 4), ("none", 6), ("active", 9)], 4, False, 1, None, 1),
    ("clock runs backwards", [("poc", 8), ("active", 6)], 2, False, None, None, 3),
]


@pytest.mark.parametrize("case", HISTORIES, ids=[h[0] for h in HISTORIES])
def test_histories(spark, case):
    name, steps, n_transitions, censored, none_days, poc_days, pub_days = case
    cid = "CVE-2024-5000"
    rows = [(i + 1, f"{i:040d}", dt.datetime(2024, 1, day, 12), f"2024/5xxx/{cid}.json", _doc(cid, state))
            for i, (state, day) in enumerate(steps)]
    revs = spark.createDataFrame(rows, "seq long, commit_sha string, commit_ts timestamp, path string, content string")
    hist = H.detect_transitions(N.exploitation_observations(N.resolve_record_ids(revs)), commits_per_chunk=2)
    assert hist.count() == n_transitions
    life = collect(L.lifecycle_one_pass(hist))[0]
    assert (life["exploitation_left_censored"], life["days_none_to_active"], life["days_poc_to_active"]) == (
        censored, none_days, poc_days)
    store = spark.createDataFrame([(cid, "2024-01-03T00:00:00Z")], "cve_id string, date_published string")
    days = collect(L.publish_to_active_days(store, L.first_milestones(hist)))[0]["days_publish_to_active"]
    assert days == pub_days


def test_publication_date_as_written(spark):
    df = spark.createDataFrame([("a", "2024-01-01T23:30:00-05:00", dt.datetime(2024, 1, 2, 1)),
                                ("b", "2024-13-01", dt.datetime(2024, 1, 2)), ("c", None, dt.datetime(2024, 1, 2))],
                               "cve_id string, date_published string, first_active_date timestamp")
    got = {r["cve_id"]: r["d"] for r in df.select("cve_id", L.publish_days(F.col("date_published"),
                                                                            F.col("first_active_date")).alias("d")).collect()}
    assert got == {"a": 1, "b": None, "c": None}


def test_json_types_and_repeated_keys(spark):
    """Made-up document: numbers where text belongs, scores that are no numbers, a key twice."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    scores = ["NaN", "Infinity", "7.5d", "7.5", 8]
    doc = {"cveMetadata": {"cveId": "CVE-2024-0001"}, "containers": {"cna": {
        "affected": [{"vendor": 5}, {"vendor": "v", "product": 6}],
        "problemTypes": [{"descriptions": [{"cweId": 79}, {"cweId": "CWE-79"}]}],
        "metrics": [{"cvssV3_1": {"version": "3.1", "baseScore": s}} for s in scores]}}}
    text = json.dumps(doc)[:-1] + ', "x": 1, "x": 2}'
    files = spark.createDataFrame([("2024/0xxx/CVE-2024-0001.json", text)], "path string, content string")
    records = N.winning_records(files)
    assert [(r["vendor"], r["product"]) for r in N.vendor_products(records).collect()] == [("v", "6")]
    assert [r["cwe_id"] for r in N.weaknesses(records).collect()] == ["CWE-79"]
    assert sorted(str(r["base_score"]) for r in N.cvss_metrics(records).collect()) == ["7.5", "8.0", "None", "None", "None"]

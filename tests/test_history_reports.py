"""Reports and audits over the whole history against plain versions."""

import datetime as dt

import pytest
from cvelake.plans import audits, reports
from cvelake.schemas import EXPORT_LINES
from tests.conftest import collect


def plain_state(changes, moment):
    """Each record's value at a moment, from (cve_id, observed_date, seq, value)."""
    latest = {}
    for cve_id, at, seq, value in changes:
        if at < moment and (cve_id not in latest or (at, seq) > latest[cve_id][0]):
            latest[cve_id] = ((at, seq), value)
    return {cve_id: value for cve_id, (_, value) in latest.items()}


def test_exposure_periods(spark):
    def at(hour):
        return dt.datetime(2024, 5, 1, hour)

    # Made-up changes: A is active from 1 to 3 and from 6, B from 3 to 4, C never.
    changes = [("A", 1, 1, "active"), ("A", 2, 3, "poc"), ("A", 3, 6, "active"), ("B", 4, 3, "active"),
               ("B", 5, 4, "poc"), ("C", 6, 2, "active"), ("C", 7, 2, "none")]
    log = spark.createDataFrame([(i, s, at(h), v) for i, s, h, v in changes],
                                "cve_id string, seq long, observed_date timestamp, value string")
    products = spark.createDataFrame([("A", "x", "p"), ("B", "x", "p"), ("C", "x", "p"), ("B", None, "q")],
                                     "cve_id string, vendor string, product string")
    got = {tuple(r) for r in reports.product_exposure_periods(log, products).collect()}
    assert got == {("x", "p", at(1), at(4), 2, 1), ("x", "p", at(6), None, 1, 1), (None, "q", at(3), at(4), 1, 1)}


def spelt_alike(value):
    """A JSON value with numbers, absent fields and their order in one spelling."""
    if isinstance(value, dict):
        return sorted((k, spelt_alike(v)) for k, v in value.items() if v is not None)
    if isinstance(value, list):
        return [spelt_alike(v) for v in value]
    return float(value) if isinstance(value, int) and not isinstance(value, bool) else value


def test_export_diff_compares_values(spark):
    def lines(*texts):
        return spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], EXPORT_LINES)

    # Lines made up for the test: other spellings, a repeated row, a new value and no id.
    old = lines('{"cve_id":"A","cvss_score":7.0,"state":null}', '{"cve_id":"B","cwe":"x"}', '{"cve_id":"C"}', '{"state":"s"}')
    new = lines('{"state":"s"}', "", '{"cve_id": "\\u0041", "cvss_score": 7}', '{"cve_id":"B","cwe":"X","cwe_ids":["1"]}',
                '{"cve_id":"C"}', '{"cve_id":"C"}', '{"cwe":"y"}')
    got = {r["cve_id"]: (r["change"], r["differing"], len(r["old_lines"]), len(r["new_lines"]))
           for r in audits.export_diff(old, new).collect()}
    assert got == {"B": ("changed", ["cwe", "cwe_ids"], 1, 1), "C": ("changed", [], 1, 2), None: ("changed", ["cwe", "state"], 1, 2)}
    assert audits.export_diff(old, old).count() == 0
    assert {r["change"] for r in audits.export_diff(old.limit(0), old).collect()} == {"added"}

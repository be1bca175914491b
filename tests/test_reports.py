"""Hand-worked cases for the listing-lag and per-vendor latency reports."""

import datetime as dt

import pytest

from cvelake.operators import lifecycle as L
from cvelake.plans import reports
from tests.conftest import collect, keyed

UTC = dt.timezone.utc

# Made-up stored history: a record seen active late in the UTC day, one never
# active, one whose history repeats rows, and one that went active before it
# was published.
HISTORY = [
    ("CVE-2024-0001", 1, "none", dt.datetime(2024, 1, 1, 8, tzinfo=UTC)),
    ("CVE-2024-0001", 2, "active", dt.datetime(2024, 1, 5, 23, 30, tzinfo=UTC)),
    ("CVE-2024-0001", 3, "none", dt.datetime(2024, 1, 6, tzinfo=UTC)),
    ("CVE-2024-0001", 4, "active", dt.datetime(2024, 1, 7, tzinfo=UTC)),
    ("CVE-2024-0002", 1, "poc", dt.datetime(2024, 2, 1, tzinfo=UTC)),
    ("CVE-2024-0003", 5, "active", dt.datetime(2024, 3, 10, tzinfo=UTC)),
    ("CVE-2024-0003", 5, "active", dt.datetime(2024, 3, 10, tzinfo=UTC)),
    ("CVE-2024-0004", 6, "active", dt.datetime(2023, 12, 1, tzinfo=UTC)),
]

# Made-up stored records: listing dates with an offset, a blank one, text that
# is not a date, and a listing that came before any observed activity.
RECORDS = [
    ("CVE-2024-0001", "2024-01-01T00:00:00Z", "2024-01-15"),
    ("CVE-2024-0002", "2024-01-20", "2024-02-10T00:00:00-05:00"),
    ("CVE-2024-0003", "2024-03-01", "2024-03-01"),
    ("CVE-2024-0004", "2024-01-01", ""),
    ("CVE-2024-0005", "not a date", "soon"),
]


@pytest.fixture(scope="module")
def tables(spark):
    history = spark.createDataFrame(
        HISTORY, "cve_id string, seq long, value string, observed_date timestamp")
    records = spark.createDataFrame(RECORDS, "cve_id string, date_published string, kev_date_added string")
    return records, L.first_milestones(history)


def test_kev_listing_lag(tables):
    records, milestones = tables
    rows = keyed(collect(reports.kev_listing_lag(records, milestones)), "cve_id")
    assert set(rows) == {"CVE-2024-0001", "CVE-2024-0002", "CVE-2024-0003"}
    assert rows["CVE-2024-0001"]["days_active_to_listing"] == 10
    assert rows["CVE-2024-0002"]["days_active_to_listing"] is None
    assert rows["CVE-2024-0002"]["kev_date_added"] == "2024-02-10T00:00:00-05:00"
    assert rows["CVE-2024-0003"]["days_active_to_listing"] == -9


def test_latency_by_vendor(spark, tables):
    records, milestones = tables
    # Made-up products: padded and repeated names, a blank and a NULL vendor,
    # and a product of a record that has no stored row.
    products = spark.createDataFrame([
        ("CVE-2024-0001", 0, "Acme", "a"), ("CVE-2024-0001", 1, " Acme ", "b"),
        ("CVE-2024-0003", 0, "Acme", "c"), ("CVE-2024-0004", 0, "Acme", "d"),
        ("CVE-2024-0002", 0, "Acme", "e"), ("CVE-2024-0002", 1, "Other", "f"),
        ("CVE-2024-0002", 2, "", "g"), ("CVE-2024-0003", 1, None, "h"),
        ("CVE-2024-9999", 0, "Other", "i"),
    ], "cve_id string, pos int, vendor string, product string")
    rows = keyed(collect(reports.exploitation_latency_by_vendor(products, records, milestones)), "vendor")
    assert set(rows) == {"Acme", "Other"}
    acme = rows["Acme"]
    # Days: 0001 published 2024-01-01, active 2024-01-05 -> 4; 0003 -> 9; 0004 active early -> 0.
    assert (acme["records"], acme["ever_active"], acme["with_days"]) == (4, 3, 3)
    assert (acme["min_days"], acme["max_days"]) == (0, 9)
    assert acme["median_days"] == pytest.approx(4.0)
    assert acme["p90_days"] == pytest.approx(8.0)
    assert acme["mean_days"] == pytest.approx(13 / 3)
    other = rows["Other"]
    assert (other["records"], other["ever_active"], other["with_days"], other["median_days"]) == (2, 0, 0, None)


def test_active_high_severity(spark):
    """Made-up records around the least score and with equal dates."""
    day = dt.datetime(2024, 5, 1)
    rows = [("A", "active", 7.0, day, 3), ("B", "active", 6.9, day, 3), ("C", "poc", 9.0, day, 3),
            ("D", "active", 9.8, day + dt.timedelta(days=1), 4), ("E", "active", None, day, 1), ("F", "active", 8.0, None, None),
            ("0", "active", 7.5, day, 2)]
    records = spark.createDataFrame(rows, "cve_id string, exploitation string, cvss_score double, "
                                          "first_active_date timestamp, days_publish_to_active int")
    got = reports.active_high_severity(records).collect()
    assert [(r["rank"], r["cve_id"]) for r in sorted(got)] == [(1, "D"), (2, "0"), (3, "A"), (4, "F")]

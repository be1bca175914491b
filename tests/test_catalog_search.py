"""Catalog loading, search, sorting, report, shards and CSV against brute force and hand-worked rows."""

import glob
import os

import pytest

from cvelake import table_queries as tq
from cvelake.sinks.csv import CSV_COLUMNS, export_csv, read_csv
from cvelake.sources.shards import parse_export_lines
from cvelake.sources.shards import parse_export_lines
from tests.conftest import collect


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_read_shards_fails_on_bad_line(spark):
    # Made-up export lines: one good object, one blank line and one truncated object.
    df = spark.createDataFrame([(0, 0, '{"cve_id": "CVE-2024-0001"}'), (1, 0, "   "), (2, 1, '{"cve_id": "CVE-')],
                               "line_no long, shard int, line string")
    with pytest.raises(Exception):
        parse_export_lines(df).collect()
    ok = parse_export_lines(df.filter("line_no < 2")).collect()
    assert [r["cve_id"] for r in ok] == ["CVE-2024-0001"]


def _ids(df):
    return sorted(r["cve_id"] for r in df.select("cve_id").collect())


def test_bad_line_fails_every_use(spark):
    """A deliberately broken line."""
    bad = spark.createDataFrame([(1, 0, '{"cve_id": "CVE-2024-0001"}'), (2, 0, '{"cve_id": ')],
                                "line_no long, shard int, line string")
    with pytest.raises(Exception, match="malformed export line"):
        parse_export_lines(bad).count()


def test_search_joins_its_filters_and_sorts(spark, folder):
    """A search finds what each filter finds alone, in the order of the whole catalog."""
    filters = tq.default_search_filters()
    alone = [tq.filter_in(spark, folder, "technical_impact", filters["in"]["technical_impact"]),
             tq.filter_any_substring(spark, folder, "product", filters["any_substring"]["product"]),
             tq.filter_min_score(spark, folder, filters["min_score"]),
             tq.filter_date_range(spark, folder, "date_published", *filters["date_range"]["date_published"])]
    want = set.intersection(*[set(_ids(df)) for df in alone])
    for search, order in [(tq.search_catalog(spark, folder), tq.sort_active_since(spark, folder)),
                          (tq.search_catalog(spark, folder, order=[("vendor", "asc")]),
                           tq.sort_catalog(spark, folder, [("vendor", "asc")]))]:
        place = {r["cve_id"]: r["rank"] for r in collect(order)}
        found = [r["cve_id"] for r in sorted(collect(search), key=lambda r: r["rank"])]
        assert set(found) == want and found == sorted(found, key=place.get) and found


def test_csv_keeps_rows_without_an_id_or_with_the_same_one(spark, tmp_path):
    """Made-up lines."""
    texts = ['{"cve_id":"A","vendor":"1"}', '{"cve_id":"A","vendor":"2"}', '{"vendor":"3"}', '{"cve_id":"B","cvss_score":7.5}']
    lines = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "line_no long, shard int, line string")
    lines.write.parquet(f"{tmp_path}/export_lines.parquet")
    rows = collect(tq.export_csv(spark, str(tmp_path)))
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4]
    assert {(r["cve_id"], r["vendor"], r["cvss_score"]) for r in rows} == {
        ("A", "1", None), ("A", "2", None), (None, "3", None), ("B", None, 7.5)}

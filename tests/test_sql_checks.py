"""Each reference SQL file, run in DuckDB, against the Spark job of the same name."""

import datetime as dt
import math

import duckdb
import pytest

from cvelake import table_queries as tq
from cvelake.oracles import load_all

TABLES = ["revisions", "record_files", "export_lines", "exploitation_log", "cve_store", "product_store", "run_meta"]
SQL = load_all()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(SQL[name])
    sql_cols = [d[0] for d in cur.description]
    want = _rows(cur.fetchall())
    df = getattr(tq, name)(spark, folder)
    assert df.columns == sql_cols
    got = _rows(tuple(r) for r in df.collect())
    assert got == want

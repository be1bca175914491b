"""Properties of the backfill, incremental and streaming jobs."""

import pytest
from pyspark.sql import functions as F

from cvelake import table_queries as tq
from cvelake.plans.backfill import backfill
from cvelake.plans.incremental import incremental_update, plan_update
from cvelake.plans.store import TableState, TableStore
from cvelake.session import new_work_dir
from cvelake.sources.tables import read_table
from cvelake.streaming.transitions import OUTPUT_SCHEMA, stream_transitions
from tests.conftest import collect

NOW = "2026-01-01T00:00:00+00:00"
HIST = ["cve_id", "seq", "value", "previous_value", "observed_date", "ssvc_timestamp", "commit_sha"]


def _hist(df):
    return sorted(tuple(r[c] for c in HIST) for r in collect(df.select(*HIST)))


@pytest.fixture(scope="module")
def revs(spark, sf01):
    return read_table(spark, sf01, "revisions")


def test_batch_split_gives_backfill_history(spark, revs):
    tip = revs.agg(F.max("seq")).first()[0]
    full = backfill(revs, TableStore(spark, new_work_dir(spark, "t-full")), now=NOW)
    store = TableStore(spark, new_work_dir(spark, "t-split"))
    backfill(revs, store, until=tip // 3, now=NOW)
    incremental_update(revs, store.latest(), store, until=2 * tip // 3, now=NOW)
    last = incremental_update(revs, store.latest(), store, now=NOW)
    assert _hist(last.history) == _hist(full.history)
    # Records whose file still exists at the tip agree with the backfill.
    cols = ["cve_id", "state", "date_published", "exploitation", "automatable", "first_active_date",
            "exploitation_left_censored", "days_publish_to_active", "raw_file_path", "kev_date_added"]
    want = {r["cve_id"]: r for r in collect(full.records.select(*cols))}
    got = {r["cve_id"]: r for r in collect(last.records.select(*cols))}
    assert set(want) <= set(got)
    # An update re-ingests only changed files, so where several files claim one
    # id the winner can differ from a fresh build; compare the other ids.
    shared = _ids_claimed_twice(revs, tip)
    assert shared, "the tables are expected to hold an id claimed by two files"
    assert {k: got[k] for k in want if k not in shared} == {k: v for k, v in want.items() if k not in shared}


def _ids_claimed_twice(revs, tip):
    from cvelake.operators import history as H
    from cvelake.operators import normalize as N
    parsed = N.parse_records(H.snapshot_as_of(revs, tip))
    counts = parsed.groupBy("cve_id_in_doc").count().filter("count > 1")
    return {r[0] for r in counts.collect()}


def test_modes_and_crash_before_commit(spark, revs):
    tip = revs.agg(F.max("seq")).first()[0]
    assert plan_update({}, revs)["mode"] == "backfill"
    store = TableStore(spark, new_work_dir(spark, "t-modes"))
    first = backfill(revs, store, now=NOW)
    assert plan_update(first.meta, revs)["mode"] == "noop"
    assert plan_update(first.meta, revs, until=tip)["since_seq"] == tip
    # A run that wrote tables but died before its run record is invisible.
    crashed = store.run_dir("99999999T999999999999Z-crashed")
    first.records.write.parquet(f"{crashed}/cve.parquet")
    assert store.committed_runs() == [first.run_id]
    again = incremental_update(revs, store.latest(), store, now=NOW)
    assert again.run_id == ""
    with pytest.raises(ValueError):
        plan_update({"last_processed_sha": "0" * 40}, revs)


def test_stream_update_equals_batch_update(spark, sf01):
    want = _hist(_incremental_history(spark, sf01))
    got = _hist(tq.stream_incremental_update(spark, sf01, commits_per_block=50))
    assert got == want


def _incremental_history(spark, folder):
    store = TableStore(spark, new_work_dir(spark, "t-inc"))
    res = incremental_update(read_table(spark, folder, "revisions"), tq._stored_state(spark, folder), store, now=NOW)
    return res.history


def test_backfill_rerun_is_identical(spark, revs):
    a = backfill(revs, TableStore(spark, new_work_dir(spark, "t-a")), now=NOW)
    b = backfill(revs, TableStore(spark, new_work_dir(spark, "t-b")), now=NOW)
    assert sorted(map(tuple, a.records.collect())) == sorted(map(tuple, b.records.collect()))
    for name in a.children:
        assert sorted(map(tuple, a.children[name].collect())) == sorted(map(tuple, b.children[name].collect()))

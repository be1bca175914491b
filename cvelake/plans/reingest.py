"""Re-normalise every current record file into the stored tables.

Used after the normalisation rules change. History, cursor and the derived
lifecycle columns are left alone; ``refresh_derived_after_reingest`` follows
it with a lifecycle recomputation so corrected publication dates count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cvelake.operators import normalize as N
from cvelake.operators.lifecycle import attach_lifecycle
from cvelake.operators.merge import attach_primary_cvss, evolve_table, replace_children, upsert_snapshot
from cvelake.plans.backfill import RunResult, finish_run, normalized_tables
from cvelake.plans.store import CHILD_TABLES, STORE_KEYS, TableState, TableStore, iso_now, new_run_id
from cvelake.schemas import RECORD_TABLE
from cvelake.session import ensure_checkpoint_dir


def reingest_tables(files: DataFrame, state: TableState, sha: str, now) -> dict[str, DataFrame]:
    """The re-ingested record table and child tables, not yet written."""
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)
    winners = N.winning_records(files).checkpoint(eager=True)
    tables = normalized_tables(winners, sha, iso_now(now))
    ids = tables["snapshot"].select("cve_id")
    records = upsert_snapshot(evolve_table(state.records, RECORD_TABLE), tables["snapshot"])
    out = {"cve": attach_primary_cvss(records, tables["cve_cvss"], keep_stale=True)}
    for name in ("cve_vendor_product", "cve_cwe", "cve_cvss"):
        out[name] = replace_children(state.child(spark, name), tables[name], ids)
    return out


def reingest(files: DataFrame, state: TableState, store: TableStore, sha: str, now=None,
             refresh_lifecycle: bool = False) -> RunResult:
    """Write re-ingested record and child tables as a new run of ``store``.

    With ``refresh_lifecycle`` the seven derived columns are then recomputed
    from the whole stored history for every id; otherwise they stay as stored.
    The history and the cursor carry over unchanged.
    """
    run_id = new_run_id()
    tables = reingest_tables(files, state, sha, now)
    where = {}
    for name in CHILD_TABLES:
        where = store.write_table(run_id, name, tables[name], where)
    cve = tables["cve"]
    if refresh_lifecycle and state.history is not None:
        cve = attach_lifecycle(cve, state.history)
    where = store.write_table(run_id, "cve", cve, where)
    if state.fingerprints is not None:
        # The cursor does not move, so the tree at the cursor is unchanged.
        where = store.write_table(run_id, "tree_fingerprints", state.fingerprints, where)
    history_runs = list(state.history_runs)
    if state.history is not None and not history_runs:
        store.write_history_part(run_id, state.history)
        history_runs = [run_id]
    meta = {k: v for k, v in state.meta.items() if k not in STORE_KEYS}
    return finish_run(store, run_id, meta, history_runs, where)

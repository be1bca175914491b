"""Bring stored tables up to a newer commit.

The run reads the cursor from the run record and picks a mode: a full
backfill when there is no cursor, nothing when the cursor is at the target
commit, otherwise a delta: mine the new commits starting from each record's
stored value, re-ingest only the files whose content changed, recompute the
lifecycle of touched records, and commit the new cursor last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.operators import history as H
from cvelake.operators import normalize as N
from cvelake.operators.lifecycle import attach_lifecycle
from cvelake.operators.merge import (append_history, attach_primary_cvss, evolve_table, replace_children,
                                     touched_ids, upsert_snapshot)
from cvelake.plans.backfill import (BeforeCommit, RunResult, backfill, finish_run, mine_history, normalized_tables,
                                    sha_of, tip_seq)
from cvelake.plans.store import (CHILD_TABLES, STORE_KEYS, TableState, TableStore, iso_now, new_run_id,
                                 run_meta_dict)
from cvelake.schemas import RECORD_TABLE
from cvelake.session import ensure_checkpoint_dir

CURSOR_KEY = "last_processed_sha"


def plan_update(meta: dict[str, str], revisions: DataFrame, until: int | None = None) -> dict:
    """What an update run does: ``mode`` is ``backfill`` without a cursor,
    ``noop`` when the cursor's commit is ``until``, else ``delta``, with
    ``since_seq`` and ``until_seq``. A cursor naming a commit missing from the
    log raises, because resuming from it would silently skip or repeat work.
    """
    until = tip_seq(revisions) if until is None else until
    sha = meta.get(CURSOR_KEY)
    if not sha:
        return {"mode": "backfill", "since_seq": None, "until_seq": until}
    # A filter on one commit: pushed to the scan, one aggregate row back.
    since = revisions.filter(F.col("commit_sha") == F.lit(sha)).agg(F.max("seq")).first()[0]
    if since is None:
        raise ValueError(f"cursor commit {sha} is not in the revision log")
    # A cursor at or past the target (a replayed micro-batch, say) has nothing to do.
    return {"mode": "noop" if since >= until else "delta", "since_seq": since, "until_seq": until}


def update_mode(spark: SparkSession, run_meta: DataFrame, revisions: DataFrame,
                until: int | None = None) -> DataFrame:
    """``plan_update`` as a one-row DataFrame (mode, since_seq, until_seq)."""
    plan = plan_update(run_meta_dict(run_meta), revisions, until)
    # To bring a table to an earlier commit is a delta too; only the job passes over it.
    behind = plan["mode"] == "noop" and plan["since_seq"] != plan["until_seq"]
    return spark.createDataFrame([("delta" if behind else plan["mode"], plan["since_seq"], plan["until_seq"])],
                                 "mode string, since_seq bigint, until_seq bigint")


def incremental_update(revisions: DataFrame, state: TableState, store: TableStore,
                       until: int | None = None, now=None,
                       commits_per_chunk: int = H.DEFAULT_COMMITS_PER_CHUNK,
                       before_commit: BeforeCommit | None = None) -> RunResult:
    """Advance ``state`` to commit ``until`` (default the tip) and commit the
    result as a new run of ``store``.

    History: changes of the commits after the cursor, each record's walk
    seeded with its stored value at its greatest seq, appended idempotently.
    Net changes: found from the stored content hashes of the tree at the
    cursor and the range's last revision per path, then stored for the next run.
    Snapshot: the net-changed record files as of ``until`` are upserted into
    the record table (deleted or broken files leave stored rows alone), their
    child rows replaced and primary scores attached with stale values kept.
    Lifecycle: recomputed for ids with a new history row or a new snapshot.

    If ``store`` itself holds ``state``, only the buckets of touched ids and of changed
    paths are read, merged and rewritten; other buckets keep their files.
    """
    spark = revisions.sparkSession
    ensure_checkpoint_dir(spark)
    until = tip_seq(revisions) if until is None else until
    plan = plan_update(state.meta, revisions, until)
    if plan["mode"] == "backfill":
        return backfill(revisions, store, until, now, commits_per_chunk, before_commit)
    if plan["mode"] == "noop":
        return RunResult("", evolve_table(state.records, RECORD_TABLE), dict(state.children), state.history, state.meta)

    since = plan["since_seq"]
    sha = sha_of(revisions, until)
    now_text = iso_now(now)
    run_id = new_run_id()

    # History: mine the delta, seeded by commit order, and append what is new.
    seed = H.resume_seed(state.history)
    mined = mine_history(revisions, since, until, seed=seed, commits_per_chunk=commits_per_chunk)
    appended = append_history(state.history, mined)
    in_place = state.root == store.root
    if in_place:
        # The store already holds the stored rows: write only the new ones.
        new_rows = appended.join(state.history.select("cve_id", "commit_sha"), ["cve_id", "commit_sha"], "left_anti")
        store.write_history_part(run_id, new_rows)
        history_runs = [*state.history_runs, run_id]
    else:
        store.write_history_part(run_id, appended)
        history_runs = [run_id]
    history = store.read_history(history_runs)
    new_ids = store.read_history([run_id]).join(
        state.history.select("cve_id", "commit_sha"), ["cve_id", "commit_sha"], "left_anti").select("cve_id")

    # Net changes from the stored content hashes of the tree at the cursor,
    # so only the range is read. A state without them (written by another
    # tool) has them computed once from the log as of the cursor.
    old_fingerprints = state.fingerprints
    if old_fingerprints is None:
        old_fingerprints = H.tree_fingerprints(H.snapshot_as_of(revisions, since)).checkpoint(eager=True)
    changed = H.changed_since(revisions, since, until, old_fingerprints).checkpoint(eager=True)
    # Snapshot of the net-changed files only. A net-changed path has a
    # revision inside the range, so its version at ``until`` is read from the
    # range alone, not from the whole log.
    in_range = H.revision_range(revisions, since, until)
    docs = H.snapshot_as_of(in_range.join(changed, "path", "left_semi"), until)
    winners = N.winning_records(docs).checkpoint(eager=True)
    tables = normalized_tables(winners, sha, now_text)
    ids = tables["snapshot"].select("cve_id")
    touched = touched_ids(new_ids, ids)

    where = state.files if in_place else {}

    def buckets(name: str, keys: DataFrame) -> set[int] | None:
        """The buckets of a table to rewrite; None for all."""
        return store.buckets_of(name, keys) if in_place and name in where else None

    def stored(name: str, among: set[int] | None, whole: DataFrame) -> DataFrame:
        return whole if among is None else store.read_table(name, where, among)

    among = buckets("tree_fingerprints", changed)
    prints = H.with_changes(stored("tree_fingerprints", among, old_fingerprints), changed)
    written = store.write_table(run_id, "tree_fingerprints", prints, where, among)
    for name in CHILD_TABLES:
        among = buckets(name, ids)
        rows = replace_children(stored(name, among, state.child(spark, name)), tables[name], ids)
        written = store.write_table(run_id, name, rows, written, among)
    among = buckets("cve", touched)
    records = evolve_table(stored("cve", among, state.records), RECORD_TABLE)
    with_scores = attach_primary_cvss(upsert_snapshot(records, tables["snapshot"]), tables["cve_cvss"], keep_stale=True)
    written = store.write_table(run_id, "cve", attach_lifecycle(with_scores, history, ids=touched), written, among)

    meta = {k: v for k, v in state.meta.items() if k not in STORE_KEYS}
    meta.update({CURSOR_KEY: sha, "last_incremental_run_at": now_text})
    return finish_run(store, run_id, meta, history_runs, written, before_commit)

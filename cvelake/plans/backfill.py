"""The full build: change log from the whole revision history, the tip
snapshot with its children, derived lifecycle columns, then the cursor."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.operators import history as H
from cvelake.operators import normalize as N
from cvelake.operators.lifecycle import attach_lifecycle
from cvelake.operators.merge import attach_primary_cvss, evolve_table
from cvelake.plans.store import CHILD_TABLES, Files, TableStore, as_timestamp, iso_now, new_run_id
from cvelake.schemas import RECORD_TABLE
from cvelake.session import ensure_checkpoint_dir


@dataclass
class RunResult:
    run_id: str
    records: DataFrame
    children: dict[str, DataFrame]
    history: DataFrame
    meta: dict[str, str]


# Called with a run's tables when they are written and before the cursor moves.
BeforeCommit = Callable[[RunResult], None]


def finish_run(store: TableStore, run_id: str, meta: dict[str, str], history_runs: list[str], where: Files,
               before_commit: BeforeCommit | None = None) -> RunResult:
    """Make the written tables the store's current state, by its run record."""
    record = store.run_record(meta, store.joined_history(run_id, history_runs), where)
    state = store.state(record)
    result = RunResult(run_id, state.records, state.children, state.history, record)
    if before_commit:
        before_commit(result)
    store.commit(run_id, record)
    return result


def tip_seq(revisions: DataFrame) -> int | None:
    return revisions.agg(F.max("seq")).first()[0]


def sha_of(revisions: DataFrame, seq: int) -> str:
    """The commit sha of ``seq``; fails when the commit is not in the log."""
    row = revisions.filter(F.col("seq") == F.lit(seq)).select("commit_sha").limit(1).collect()
    if not row:
        raise ValueError(f"commit {seq} is not in the revision log")
    return row[0][0]


def mine_history(revisions: DataFrame, since: int | None, until: int, seed: DataFrame | None = None,
                 commits_per_chunk: int = H.DEFAULT_COMMITS_PER_CHUNK) -> DataFrame:
    """Exploitation changes of the commits in ``(since, until]``, with ``path``."""
    in_range = H.revision_range(revisions, since, until)
    observations = N.exploitation_observations(N.resolve_record_ids(in_range))
    return H.detect_transitions(observations, seed=seed, commits_per_chunk=commits_per_chunk)


def normalized_tables(records: DataFrame, sha: str, now) -> dict[str, DataFrame]:
    """Snapshot rows and the three child tables of winning records."""
    return {
        "snapshot": N.snapshot_rows(records, sha, as_timestamp(now)),
        "cve_vendor_product": N.vendor_products(records),
        "cve_cwe": N.weaknesses(records),
        "cve_cvss": N.primary_cvss(records),
    }


def backfill(revisions: DataFrame, store: TableStore, until: int | None = None, now=None,
             commits_per_chunk: int = H.DEFAULT_COMMITS_PER_CHUNK,
             before_commit: BeforeCommit | None = None) -> RunResult:
    """Build every table from the revision history up to ``until`` (default the tip).

    Writes the history part, the record table and its children into a new
    run of ``store`` and commits the run record last. Rerunning gives the same
    tables; a crash before the commit leaves the store as it was.
    """
    spark = revisions.sparkSession
    ensure_checkpoint_dir(spark)
    until = tip_seq(revisions) if until is None else until
    sha = sha_of(revisions, until)
    now_text = iso_now(now)
    run_id = new_run_id()

    history = mine_history(revisions, None, until, commits_per_chunk=commits_per_chunk)
    store.write_history_part(run_id, history)
    written_history = store.read_history([run_id])

    # The tree at the tip, materialised once: the records and the tree's
    # fingerprints (which let later runs find net changes from their range
    # alone) both read it, and the log is aggregated only once.
    tip = H.snapshot_as_of(revisions, until).checkpoint(eager=True)
    where = store.write_table(run_id, "tree_fingerprints", H.tree_fingerprints(tip))
    # Materialised once: the snapshot and three child tables all read it.
    records = N.winning_records(tip).checkpoint(eager=True)
    tables = normalized_tables(records, sha, now_text)

    for name in CHILD_TABLES:
        where = store.write_table(run_id, name, tables[name], where)
    base = evolve_table(tables["snapshot"], RECORD_TABLE).withColumn("exploitation_left_censored", F.lit(False))
    with_scores = attach_primary_cvss(base, store.read_table("cve_cvss", where))
    where = store.write_table(run_id, "cve", attach_lifecycle(with_scores, written_history), where)
    meta = {"last_processed_sha": sha, "backfill_completed_at": now_text, "last_incremental_run_at": now_text}
    return finish_run(store, run_id, meta, [run_id], where, before_commit)

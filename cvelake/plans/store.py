"""A versioned table store on shared storage, committed by its run record.

Layout under ``root``::

    runs/<run_id>/<table>/bucket=<b>/  the buckets of a table that the run rewrote
    runs/<run_id>/run_meta.parquet     written last: the commit point
    history/run=<run_id>/              exploitation history rows a run added
    latest                             the newest run, so that readers need not search

The record table ``cve``, its child tables and ``tree_fingerprints`` (one content hash
per record file at the cursor) are dealt over a fixed number of buckets by their key. A
run writes only the buckets that it changes, and its run record says in which run's
folder each bucket lies, so an update of a few records leaves all other files alone.

A run becomes visible only once its run record exists. A job that dies before writing it
leaves the previous state in force, and rerunning it gives the same result as an
uninterrupted run. History is append-only; the run record lists the parts that make up
the log, and a run that finds many of them joins them into one.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.functions.shards import sha1_mod
from cvelake.schemas import (CVSS_ROWS, EXPLOITATION_HISTORY, RECORD_TABLE, RUN_META, SCHEMA_VERSION,
                             TREE_FINGERPRINTS, VENDOR_PRODUCTS, WEAKNESSES)
from cvelake.sinks import files

CHILD_TABLES = {"cve_vendor_product": VENDOR_PRODUCTS, "cve_cwe": WEAKNESSES, "cve_cvss": CVSS_ROWS}
# Each bucketed table with its schema and the column that decides a row's bucket.
BUCKETED = {"cve": (RECORD_TABLE, "cve_id"), **{n: (schema, "cve_id") for n, schema in CHILD_TABLES.items()},
            "tree_fingerprints": (TREE_FINGERPRINTS, "path")}
DEFAULT_BUCKETS = 24
HISTORY_PARTS = 20  # parts of the history log above which a run joins them
HISTORY_RUNS_KEY, FILES_KEY, BUCKETS_KEY = "history_runs", "files", "buckets"
# Keys of the run record that describe the store itself and aren't carried over.
STORE_KEYS = (HISTORY_RUNS_KEY, FILES_KEY, BUCKETS_KEY)

# Where each bucket of a table lies: {table: {bucket: run}}.
Files = dict[str, dict[int, str]]


@dataclass
class TableState:
    """The stored tables a job starts from; a missing table is None."""
    records: DataFrame | None = None
    children: dict[str, DataFrame] = field(default_factory=dict)
    history: DataFrame | None = None
    meta: dict[str, str] = field(default_factory=dict)
    history_runs: list[str] = field(default_factory=list)
    # Content hashes of the record files at the cursor; None when the state has none.
    fingerprints: DataFrame | None = None
    # The store that holds the tables and where their buckets lie, if they are from one.
    root: str | None = None
    files: Files | None = None

    def child(self, spark: SparkSession, name: str) -> DataFrame:
        df = self.children.get(name)
        if df is None:
            return spark.createDataFrame([], CHILD_TABLES[name])
        return df


def new_run_id(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Tables under ``root``. The number of buckets is fixed by the first run; choose it so
    that a bucket fits a task well."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        run = self.latest_run()
        self.buckets = int(self._meta(run)[BUCKETS_KEY]) if run else buckets

    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def history_dir(self, run_id: str) -> str:
        return f"{self.root}/history/run={run_id}"

    def _is_committed(self, run_id: str) -> bool:
        return files.exists(self.spark, f"{self.run_dir(run_id)}/run_meta.parquet/_SUCCESS")

    def committed_runs(self) -> list[str]:
        return [r for r in sorted(files.names(self.spark, f"{self.root}/runs")) if self._is_committed(r)]

    def latest_run(self) -> str | None:
        """The newest committed run. The pointer is written just after a commit; a run
        that died in between is found among the later folders."""
        pointed = files.read_text(self.spark, f"{self.root}/latest") or ""
        later = (r for r in sorted(files.names(self.spark, f"{self.root}/runs"), reverse=True) if r > pointed)
        return next((r for r in later if self._is_committed(r)), pointed or None)

    def _meta(self, run_id: str) -> dict[str, str]:
        return run_meta_dict(self.spark.read.schema(RUN_META).parquet(f"{self.run_dir(run_id)}/run_meta.parquet"))

    def latest(self) -> TableState:
        """The state of the newest committed run (empty when there is none)."""
        run = self.latest_run()
        return self.state(self._meta(run)) if run else TableState()

    def state(self, meta: dict[str, str]) -> TableState:
        """The tables that a run record describes."""
        where = {name: {int(b): run for run, buckets in runs.items() for b in buckets}
                 for name, runs in json.loads(meta[FILES_KEY]).items()}
        history_runs = [r for r in meta.get(HISTORY_RUNS_KEY, "").split(",") if r]
        return TableState(
            records=self.read_table("cve", where),
            children={n: self.read_table(n, where) for n in CHILD_TABLES},
            history=self.read_history(history_runs),
            meta=meta,
            history_runs=history_runs,
            fingerprints=self.read_table("tree_fingerprints", where) if "tree_fingerprints" in where else None,
            root=self.root,
            files=where,
        )

    def read_table(self, name: str, where: Files, buckets: set[int] | None = None) -> DataFrame:
        """The rows of a table, or only of some of its buckets, whose files alone are read."""
        schema = BUCKETED[name][0]
        paths = [f"{self.run_dir(run)}/{name}/bucket={b}" for b, run in sorted(where.get(name, {}).items())
                 if buckets is None or b in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def bucket(self, name: str) -> Column:
        """The bucket of a row of the table."""
        return sha1_mod(F.col(BUCKETED[name][1]), self.buckets)

    def buckets_of(self, name: str, keys: DataFrame) -> set[int]:
        """The buckets that the keys belong to, at most as many as the store has."""
        return {r[0] for r in keys.select(self.bucket(name)).distinct().collect()}

    def write_table(self, run_id: str, name: str, df: DataFrame, where: Files | None = None,
                    buckets: set[int] | None = None) -> Files:
        """Write a table's rows, one file for each bucket. With ``buckets``, only those are
        written and replaced in ``where``. Returns where the buckets now lie."""
        rows = df.select(*BUCKETED[name][0].fieldNames(), self.bucket(name).alias("bucket"))
        if buckets is not None:
            rows = rows.filter(F.col("bucket").isin(*buckets)) if buckets else rows.limit(0)
        folder = f"{self.run_dir(run_id)}/{name}"
        rows.repartition(self.buckets, "bucket").write.partitionBy("bucket").parquet(folder)
        kept = {} if buckets is None else {b: r for b, r in (where or {}).get(name, {}).items() if b not in buckets}
        # A bucket without rows has no folder.
        written = {int(m[1]): run_id for n in files.names(self.spark, folder) if (m := re.fullmatch("bucket=(.*)", n))}
        return {**(where or {}), name: {**kept, **written}}

    def read_history(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], EXPLOITATION_HISTORY)
        paths = [self.history_dir(r) for r in runs]
        return self.spark.read.schema(EXPLOITATION_HISTORY).parquet(*paths)

    def write_history_part(self, run_id: str, rows: DataFrame) -> None:
        rows.select(*EXPLOITATION_HISTORY.fieldNames()).write.parquet(self.history_dir(run_id))

    def joined_history(self, run_id: str, runs: list[str]) -> list[str]:
        """``runs``, or one part that holds all their rows if they are many."""
        if len(runs) <= HISTORY_PARTS:
            return runs
        part = f"{run_id}-joined"
        self.write_history_part(part, self.read_history(runs))
        return [part]

    def run_record(self, meta: dict[str, str], history_runs: list[str], where: Files) -> dict[str, str]:
        """The run record of the tables that lie at ``where``, not yet written."""
        runs = {name: {run: sorted(b for b, r in places.items() if r == run) for run in sorted(set(places.values()))}
                for name, places in where.items()}
        return {**meta, "schema_version": str(SCHEMA_VERSION), HISTORY_RUNS_KEY: ",".join(history_runs),
                FILES_KEY: json.dumps(runs, separators=(",", ":")), BUCKETS_KEY: str(self.buckets)}

    def commit(self, run_id: str, record: dict[str, str]) -> None:
        """Write the run record; after this the run is the store's current state."""
        (self.spark.createDataFrame(sorted(record.items()), RUN_META).coalesce(1)
         .write.parquet(f"{self.run_dir(run_id)}/run_meta.parquet"))
        files.replace_text(self.spark, f"{self.root}/latest", run_id)


def run_meta_dict(run_meta: DataFrame | None) -> dict[str, str]:
    """A run record table (key, value) as a dict; it has one row per key."""
    if run_meta is None:
        return {}
    return {r["key"]: r["value"] for r in run_meta.select("key", "value").collect()}


def iso_now(now: dt.datetime | str | None) -> str:
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    if isinstance(now, str):
        return now
    return now.astimezone(dt.timezone.utc).isoformat()


def as_timestamp(now: dt.datetime | str | None):
    """``now`` as a timestamp literal column."""
    return F.lit(iso_now(now)).cast("timestamp")

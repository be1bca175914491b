"""Ready-made jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``revisions``, ``record_files``, ``export_lines``, ``exploitation_log``,
``cve_store``, ``product_store`` and ``run_meta``, one ``<name>.parquet``
each) and returns a DataFrame. Jobs that write tables write them to a fresh
store under the session's ``spark.checkpoint.dir``; the input folder is only
read. Parameters that the jobs need (commits, filter text, a fixed ``now``)
have defaults stated in ``DEFAULTS`` and can be overridden by keyword.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.functions.dates import utc_date
from cvelake.operators import catalog as C
from cvelake.operators import history as H
from cvelake.operators import lifecycle as L
from cvelake.operators import merge as M
from cvelake.operators import normalize as N
from cvelake.operators import repository
from cvelake.operators import search as Q
from cvelake.operators import timeline
from cvelake.plans import audits, forecast, reports
from cvelake.plans.backfill import backfill as run_backfill
from cvelake.plans.backfill import sha_of, tip_seq
from cvelake.plans.incremental import CURSOR_KEY, incremental_update as run_incremental
from cvelake.plans.incremental import plan_update
from cvelake.plans.publish import catalog_of, refresh_export
from cvelake.plans.publish import publish_update as run_publish
from cvelake.plans.reingest import reingest as run_reingest
from cvelake.plans.store import TableState, TableStore, as_timestamp, run_meta_dict
from cvelake.session import new_work_dir
from cvelake.sinks import csv
from cvelake.sinks import shards as S
from cvelake.sources import shards as R
from cvelake.sources.tables import read_table, table_path, scan_record_tree as _scan_tree, scan_revisions as _scan_revs

# Fixed run time, so that reruns give identical rows.
DEFAULT_NOW = "2026-09-01T00:00:00+00:00"

DEFAULTS = {
    "now": DEFAULT_NOW,
    "shards": 12,
    "pattern": "Exploitation",
    "filter_in": ("exploitation", ["active", None]),
    "filter_any_substring": ("vendor", "gmbh | Networks"),
    "filter_substring": ("cwe", "CWE-79"),
    "filter_min_score": "7",
    "filter_date_range": ("date_published", "2024-01-01", "2025-06-30"),
    "filter_active_since": ("2024-06-01", "2026-12-31"),
    "sort_catalog": [("cvss_score", "desc")],
    "vendors": "gmbh|systems",
}


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    # Documents may repeat a key; the last value counts, as in most JSON readers.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, d, name)


def _meta(spark, d) -> dict[str, str]:
    return run_meta_dict(_t(spark, d, "run_meta"))


def _cursor_seq(spark, d) -> int | None:
    return plan_update(_meta(spark, d), _t(spark, d, "revisions"))["since_seq"]


def _tip_sha(spark, d) -> str:
    revs = _t(spark, d, "revisions")
    return sha_of(revs, tip_seq(revs))


def _tree_records(spark, d) -> DataFrame:
    return N.winning_records(_t(spark, d, "record_files"))


def _stored_state(spark, d) -> TableState:
    return TableState(
        records=_t(spark, d, "cve_store"),
        children={"cve_vendor_product": _t(spark, d, "product_store")},
        history=_t(spark, d, "exploitation_log"),
        meta=_meta(spark, d),
    )


def _store(spark) -> TableStore:
    return TableStore(spark, new_work_dir(spark, "store"))


def _written(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """``df`` written to a new folder, a part of it for each value of ``parts``, and read back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _catalog(spark, d, shard_count: int = 12) -> DataFrame:
    return R.parse_export_lines(_t(spark, d, "export_lines"), shard_count)


def _faceted(spark, d) -> DataFrame:
    return C.vector_components(_catalog(spark, d))


def _history_log(spark, d) -> DataFrame:
    # It repeats some rows, which changes no least or greatest value.
    return _t(spark, d, "exploitation_log")


# ---------------------------------------------------------------- history

def exploitation_observations(spark, d, **kw) -> DataFrame:
    resolved = N.resolve_record_ids(_t(spark, d, "revisions"))
    return N.exploitation_observations(resolved).dropDuplicates(["seq", "path"])


def detect_transitions(spark, d, commits_per_chunk: int = H.DEFAULT_COMMITS_PER_CHUNK) -> DataFrame:
    obs = N.exploitation_observations(N.resolve_record_ids(_t(spark, d, "revisions")))
    return H.detect_transitions(obs, commits_per_chunk=commits_per_chunk)


def revision_range(spark, d, since=None, until=None) -> DataFrame:
    revs = _t(spark, d, "revisions")
    since = _cursor_seq(spark, d) if since is None else since
    until = tip_seq(revs) if until is None else until
    return H.distinct_revisions(H.revision_range(revs, since, until))


def changed_line_revisions(spark, d, pattern: str = DEFAULTS["pattern"]) -> DataFrame:
    return H.changed_line_revisions(_t(spark, d, "revisions"), pattern)


def snapshot_as_of(spark, d, at=None) -> DataFrame:
    at = _cursor_seq(spark, d) if at is None else at
    return H.snapshot_as_of(_t(spark, d, "revisions"), at)


def changed_paths(spark, d, since=None, until=None) -> DataFrame:
    revs = _t(spark, d, "revisions")
    since = _cursor_seq(spark, d) if since is None else since
    until = tip_seq(revs) if until is None else until
    return H.changed_paths(revs, since, until)


def latest_state(spark, d) -> DataFrame:
    return H.latest_state(_history_log(spark, d))


def resume_seed(spark, d) -> DataFrame:
    return H.resume_seed(_history_log(spark, d))


def first_milestones(spark, d) -> DataFrame:
    return L.first_milestones(_history_log(spark, d))


def left_censoring(spark, d) -> DataFrame:
    return L.left_censoring(_history_log(spark, d))


def transition_days(spark, d) -> DataFrame:
    return L.transition_days(L.first_milestones(_history_log(spark, d)))


def publish_to_active_days(spark, d) -> DataFrame:
    return L.publish_to_active_days(_t(spark, d, "cve_store"), L.first_milestones(_history_log(spark, d)))


# ---------------------------------------------------------------- jobs

def backfill(spark, d, until=None, now=DEFAULT_NOW) -> DataFrame:
    return run_backfill(_t(spark, d, "revisions"), _store(spark), until, now).records


def incremental_update(spark, d, until=None, now=DEFAULT_NOW) -> DataFrame:
    return run_incremental(_t(spark, d, "revisions"), _stored_state(spark, d), _store(spark), until, now).records


def publish_update(spark, d, since=None, until=None, now=DEFAULT_NOW) -> DataFrame:
    """Publish the tables as of commit ``since`` (default the stored cursor), then run the
    publishing job up to ``until``; returns the rows that it added or changed."""
    revs = _t(spark, d, "revisions")
    since = _cursor_seq(spark, d) if since is None else since
    store, export = _store(spark), new_work_dir(spark, "published")
    if since is not None:
        refresh_export(catalog_of(run_backfill(revs, store, since, now)), export, now)
    return run_publish(revs, store, export, until, now)


def reingest(spark, d, sha=None, now=DEFAULT_NOW) -> DataFrame:
    sha = _tip_sha(spark, d) if sha is None else sha
    return run_reingest(_t(spark, d, "record_files"), _stored_state(spark, d), _store(spark), sha, now).records


def refresh_derived_after_reingest(spark, d, sha=None, now=DEFAULT_NOW) -> DataFrame:
    sha = _tip_sha(spark, d) if sha is None else sha
    return run_reingest(_t(spark, d, "record_files"), _stored_state(spark, d), _store(spark), sha, now,
                        refresh_lifecycle=True).records


def update_mode(spark, d, until=None) -> DataFrame:
    from cvelake.plans.incremental import update_mode as mode
    return mode(spark, _t(spark, d, "run_meta"), _t(spark, d, "revisions"), until)


def records_as_of(spark, d, at=None, now=DEFAULT_NOW) -> DataFrame:
    at = _cursor_seq(spark, d) if at is None else at
    return audits.records_as_of(_t(spark, d, "revisions"), at, now)


def record_timeline(spark, d, commits_per_chunk: int = H.DEFAULT_COMMITS_PER_CHUNK) -> DataFrame:
    return timeline.record_timeline(_t(spark, d, "revisions"), commits_per_chunk)


def orphan_history_ids(spark, d) -> DataFrame:
    return audits.orphan_history_ids(_t(spark, d, "exploitation_log"), _t(spark, d, "cve_store"))


def skipped_revisions(spark, d) -> DataFrame:
    """Write the revisions that ingestion skips to a quarantine table, and return it read back."""
    return _written(audits.skipped_revisions(_t(spark, d, "revisions")), "quarantined-revisions")


def audit_store(spark, d, now=DEFAULT_NOW) -> DataFrame:
    """Stored records that disagree with a rebuild up to the stored cursor."""
    # As stored: columns that an older table lacks aren't compared.
    stored = spark.read.parquet(table_path(d, "cve_store"))
    return audits.compare_records(backfill(spark, d, _cursor_seq(spark, d), now), stored, ("last_seen_sha", "updated_at"))


def search_export_diff(spark, d) -> DataFrame:
    return audits.export_diff(_t(spark, d, "export_lines"), _t(spark, d, "export_lines_next"))


# ---------------------------------------------------------------- merges

def upsert_snapshot(spark, d, sha=None, now=DEFAULT_NOW) -> DataFrame:
    sha = _tip_sha(spark, d) if sha is None else sha
    snap = N.snapshot_rows(_tree_records(spark, d), sha, as_timestamp(now))
    return M.upsert_snapshot(_t(spark, d, "cve_store"), snap)


def replace_children(spark, d) -> DataFrame:
    recs = H.checkpointed(_tree_records(spark, d))
    return M.replace_children(_t(spark, d, "product_store"), N.vendor_products(recs), recs.select("cve_id"))


def attach_primary_cvss(spark, d, keep_stale: bool = True) -> DataFrame:
    recs = _tree_records(spark, d)
    out = M.attach_primary_cvss(_t(spark, d, "cve_store"), N.primary_cvss(recs), keep_stale, recs.select("cve_id"))
    return out.select("cve_id", "cvss_vector", "cvss_score", "cvss_severity", "cvss_version", "cvss_source")


def append_history(spark, d) -> DataFrame:
    return M.append_history(_t(spark, d, "exploitation_log"), detect_transitions(spark, d))


def attach_lifecycle(spark, d) -> DataFrame:
    out = L.attach_lifecycle(_t(spark, d, "cve_store"), _t(spark, d, "exploitation_log"))
    return out.select("cve_id", *L_COLUMNS)


L_COLUMNS = ["first_none_date", "first_poc_date", "first_active_date", "exploitation_left_censored",
             "days_none_to_active", "days_poc_to_active", "days_publish_to_active"]


def touched_ids(spark, d) -> DataFrame:
    return M.touched_ids(_t(spark, d, "exploitation_log"), _tree_records(spark, d))


def evolve_table(spark, d) -> DataFrame:
    return M.evolve_table(spark.read.parquet(f"{d.rstrip('/')}/cve_store.parquet"))


# ---------------------------------------------------------------- normalisation

def scan_record_tree(spark, d) -> DataFrame:
    return _scan_tree(_t(spark, d, "record_files"))


def scan_revisions(spark, d) -> DataFrame:
    return _scan_revs(_t(spark, d, "revisions"))


def parse_records(spark, d) -> DataFrame:
    """Valid record documents. One parse writes two tables: these, and the invalid rows for quarantine."""
    return _written(N.checked_records(_scan_tree(_t(spark, d, "record_files"))), "parsed-records", "valid").filter(
        "valid").select("path", "cve_id_in_doc")


def resolve_record_ids(spark, d) -> DataFrame:
    return (N.resolve_record_ids(_t(spark, d, "revisions"))
            .select("seq", "commit_sha", "path", "cve_id").dropDuplicates(["seq", "path"]))


def record_snapshot(spark, d, sha=None, now=DEFAULT_NOW) -> DataFrame:
    sha = _tip_sha(spark, d) if sha is None else sha
    return N.snapshot_rows(_tree_records(spark, d), sha, as_timestamp(now))


def vendor_products(spark, d) -> DataFrame:
    return N.vendor_products(_tree_records(spark, d))


def weaknesses(spark, d) -> DataFrame:
    return N.weaknesses(_tree_records(spark, d))


def cvss_metrics(spark, d) -> DataFrame:
    return N.cvss_metrics(_tree_records(spark, d))


def primary_cvss(spark, d) -> DataFrame:
    return N.primary_cvss(_tree_records(spark, d))


def ssvc_decisions(spark, d) -> DataFrame:
    return N.ssvc_decisions(_tree_records(spark, d))


def kev_listings(spark, d) -> DataFrame:
    return N.kev_listings(_tree_records(spark, d))


# ---------------------------------------------------------------- catalog and export

def collect_children(spark, d) -> DataFrame:
    return C.collect_children(_t(spark, d, "product_store"), ["vendor", "product"], "items")


def child_labels(spark, d) -> DataFrame:
    recs = H.checkpointed(_tree_records(spark, d))
    return C.child_labels(recs.select("cve_id"), N.vendor_products(recs), N.weaknesses(recs))


def build_catalog(spark, d, now=DEFAULT_NOW) -> DataFrame:
    res = run_backfill(_t(spark, d, "revisions"), _store(spark), None, now)
    return catalog_of(res)


def export_shards(spark, d, now=DEFAULT_NOW, n: int = 12) -> DataFrame:
    catalog = build_catalog(spark, d, now)
    return S.export_shards(catalog, new_work_dir(spark, "export"), now, n)


def assign_shards(spark, d, n: int = 12) -> DataFrame:
    return S.assign_shards(_t(spark, d, "cve_store").select("cve_id"), "cve_id", n)


def export_manifest(spark, d, now=DEFAULT_NOW, n: int = 12) -> DataFrame:
    manifest = S.export_manifest(_t(spark, d, "cve_store"), now, n)
    folder = new_work_dir(spark, "manifest")
    path = S.write_manifest(manifest, folder)
    from cvelake.schemas import MANIFEST
    return spark.read.schema(MANIFEST).json(path)


def read_shards(spark, d, shard_count: int = 12) -> DataFrame:
    return _catalog(spark, d, shard_count)


def vector_components(spark, d) -> DataFrame:
    return _faceted(spark, d).select("cve_id", "cvss_av", "cvss_ac", "cvss_at", "cvss_pr", "cvss_ui")


def record_links(spark, d) -> DataFrame:
    return Q.record_links(_catalog(spark, d), Q.RAW_RECORD_URL)


def report_table(spark, d) -> DataFrame:
    return Q.report_table(_catalog(spark, d))


# ---------------------------------------------------------------- search

def filter_in(spark, d, column=None, values=None) -> DataFrame:
    dc, dv = DEFAULTS["filter_in"]
    column, values = column or dc, dv if values is None else values
    return Q.filter_in(_faceted(spark, d), column, values).select("cve_id", F.col(column).alias("value"))


def filter_any_substring(spark, d, column=None, text=None) -> DataFrame:
    dc, dt = DEFAULTS["filter_any_substring"]
    column, text = column or dc, dt if text is None else text
    return Q.filter_any_substring(_catalog(spark, d), column, text).select("cve_id", F.col(column).alias("value"))


def filter_substring(spark, d, column=None, text=None) -> DataFrame:
    dc, dt = DEFAULTS["filter_substring"]
    column, text = column or dc, dt if text is None else text
    return Q.filter_substring(_catalog(spark, d), column, text).select("cve_id", F.col(column).alias("value"))


def filter_min_score(spark, d, minimum=None) -> DataFrame:
    minimum = DEFAULTS["filter_min_score"] if minimum is None else minimum
    return Q.filter_min_score(_catalog(spark, d), minimum).select("cve_id", "cvss_score")


def filter_date_range(spark, d, column=None, start=None, end=None) -> DataFrame:
    dc, ds, de = DEFAULTS["filter_date_range"]
    column = column or dc
    start, end = (ds, de) if start is None and end is None else (start, end)
    return Q.filter_date_range(_catalog(spark, d), column, start, end).select("cve_id", F.col(column).alias("value"))


def filter_active_since(spark, d, start=None, end=None) -> DataFrame:
    ds, de = DEFAULTS["filter_active_since"]
    start, end = (ds, de) if start is None and end is None else (start, end)
    return Q.filter_active_since(_catalog(spark, d), start, end).select("cve_id", "first_active_date")


def default_search_filters() -> dict:
    """The filters the search and count jobs apply unless given others."""
    return {
        "in": {"technical_impact": ["total", None]},
        "any_substring": {"product": "a"},
        "min_score": "4",
        "date_range": {"date_published": ("2023-01-01", None)},
    }


def search_catalog(spark, d, filters=None, order=None) -> DataFrame:
    filters = default_search_filters() if filters is None else filters
    return Q.search_catalog(_faceted(spark, d), filters, order, ["cve_id"])


def export_csv(spark, d, filters=None, order=None) -> DataFrame:
    """Write a search's result as CSV, complete and in order, and read it back with its ranks."""
    found = Q.search_catalog(_faceted(spark, d), filters, order, [column for _, column in csv.CSV_COLUMNS])
    path = new_work_dir(spark, "csv")
    csv.export_csv(found, path, ["rank"])
    types = {"days_publish_to_active": "int", "cvss_score": "double"}
    rows = csv.read_csv(spark, path)
    return rows.select("rank", *[F.col(c).cast(types.get(c, "string")).alias(c) for c in rows.columns if c != "rank"])


def match_counts(spark, d, filters=None) -> DataFrame:
    filters = default_search_filters() if filters is None else filters
    return Q.match_counts(_faceted(spark, d), filters)


def sort_active_since(spark, d, descending: bool = True) -> DataFrame:
    return Q.sort_active_since(_catalog(spark, d), descending, ["cve_id"])


def sort_catalog(spark, d, keys=None) -> DataFrame:
    keys = DEFAULTS["sort_catalog"] if keys is None else keys
    return Q.sort_catalog(_catalog(spark, d), keys, ["cve_id"])


# ---------------------------------------------------------------- reports

def active_high_severity(spark, d, now=DEFAULT_NOW) -> DataFrame:
    return reports.active_high_severity(backfill(spark, d, now=now))


def vendor_exploitation_search(spark, d, vendors=None) -> DataFrame:
    vendors = DEFAULTS["vendors"] if vendors is None else vendors
    return reports.vendor_exploitation_search(_catalog(spark, d), vendors)


def kev_listing_lag(spark, d) -> DataFrame:
    """Listing lag of every listed stored record, from the whole stored history."""
    return reports.kev_listing_lag(_t(spark, d, "cve_store"), L.first_milestones(_history_log(spark, d)))


def exploitation_latency_by_vendor(spark, d) -> DataFrame:
    """Per vendor of the stored products, records ever active and days to activity."""
    return reports.exploitation_latency_by_vendor(
        _t(spark, d, "product_store"), _t(spark, d, "cve_store"), L.first_milestones(_history_log(spark, d)))


def exploitation_survival(spark, d, now=DEFAULT_NOW) -> DataFrame:
    """How long records stay unexploited after publication, up to the newest commit's date."""
    today = _t(spark, d, "revisions").agg(F.max(utc_date(F.col("commit_ts")))).first()[0]
    return reports.exploitation_survival(backfill(spark, d, now=now), F.lit(today).cast("date"))


def exploitation_trend(spark, d) -> DataFrame:
    return reports.exploitation_trend(H.checkpointed(detect_transitions(spark, d)))


def exploitation_forecast(spark, d, cut=None, horizon=timedelta(days=90)) -> DataFrame:
    """How likely each record not exploited so far is to be within ``horizon`` after ``cut``."""
    newest = _t(spark, d, "revisions").agg(F.max("commit_ts")).first()[0]
    return forecast.exploitation_forecast(H.checkpointed(exploitation_observations(spark, d)), newest, cut, horizon)


def product_exposure_periods(spark, d, now=DEFAULT_NOW) -> DataFrame:
    """When each affected product had actively exploited records, from a full build."""
    built = run_backfill(_t(spark, d, "revisions"), _store(spark), None, now)
    return reports.product_exposure_periods(built.history, built.children["cve_vendor_product"])


# ---------------------------------------------------------------- landing and streams

def repository_revisions(spark, d) -> DataFrame:
    """Write the revision log of every branch of the stored repository and return it read back."""
    tables = [_t(spark, d, f"repo_{name}") for name in ("commits", "trees", "blobs", "branches")]
    return _written(repository.repository_revisions(*tables), "repository-revisions")


def land_repository_revisions(spark, d, branch: str | None = None, commits_per_block: int = 10000) -> DataFrame:
    """Land the log of one branch of the stored repository (default the first by name) as
    commit blocks, as the streaming jobs read it, and return it read back."""
    from cvelake.streaming.landing import land_revisions, read_landed
    log = repository_revisions(spark, d)
    branch = log.agg(F.min("branch")).first()[0] if branch is None else branch
    folder = new_work_dir(spark, "landed")
    land_revisions(log.filter(F.col("branch") == F.lit(branch)), folder, commits_per_block=commits_per_block)
    return read_landed(spark, folder)


def _streamed(spark, d, changes, schema: str, commits_per_block: int) -> DataFrame:
    """Land the log, run a checkpointed stream over it to its end, and return all it appended."""
    from cvelake.streaming.landing import land_revisions, stream_landed
    work = new_work_dir(spark, "stream")
    land_revisions(_t(spark, d, "revisions"), f"{work}/landed", commits_per_block=commits_per_block)
    query = (changes(stream_landed(spark, f"{work}/landed")).writeStream
             .format("parquet").option("path", f"{work}/out")
             .option("checkpointLocation", f"{work}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schema).parquet(f"{work}/out")


def stream_transitions(spark, d, commits_per_block: int = 100) -> DataFrame:
    """Every exploitation change, found by a stream over the landed log."""
    from cvelake.streaming import transitions
    return _streamed(spark, d, transitions.stream_transitions, transitions.OUTPUT_SCHEMA, commits_per_block)


def stream_active_alerts(spark, d, commits_per_block: int = 100) -> DataFrame:
    """An alert for each record that became actively exploited, from a stream over the landed log."""
    from cvelake.streaming import transitions
    return _streamed(spark, d, transitions.stream_active_alerts, transitions.ALERT_SCHEMA, commits_per_block)


def stream_incremental_update(spark, d, commits_per_block: int = 100, now=DEFAULT_NOW) -> DataFrame:
    """Run the update per micro-batch of commits after the stored cursor;
    returns the final exploitation history."""
    from cvelake.streaming.landing import land_revisions
    from cvelake.streaming.updates import stream_incremental_update as run
    work = new_work_dir(spark, "stream-update")
    state = _stored_state(spark, d)
    revs = _t(spark, d, "revisions")
    # Only commits after the stored cursor arrive on the stream.
    land_revisions(revs, f"{work}/landed", since=_cursor_seq(spark, d), commits_per_block=commits_per_block)
    store = TableStore(spark, f"{work}/store")
    run(spark, revs, f"{work}/landed", store, state, f"{work}/checkpoint", now)
    final = store.latest() if store.latest_run() else state
    return final.history.select("cve_id", "seq", "value", "previous_value", "observed_date",
                                "ssvc_timestamp", "commit_sha")

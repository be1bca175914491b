"""Continuous change detection over a stream of whole commits.

Each record's (last applied seq, current value) lives in Structured
Streaming state, checkpointed with the query and never expired, because a
record can change again years later. A micro-batch's rows for one record are
walked in (seq, path) order; rows at or below the stored seq are replays and
are dropped, so restarting from a checkpoint neither duplicates nor loses
changes. Commit times play no part, so there is no watermark.

Records are dealt over a fixed number of buckets, and a bucket's records are
walked together with pandas and kept in one state row: most records have a few
rows in a micro-batch, which isn't worth a call each. A bucket is bounded by the
rows of that micro-batch, never by its records' whole history.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cvelake.operators import normalize as N
from cvelake.operators.catalog import labels_from_lists

OUTPUT_SCHEMA = ("cve_id string, seq long, path string, value string, previous_value string, "
                 "observed_date timestamp, ssvc_timestamp string, commit_sha string")
# The records of a bucket, each with its last applied seq and its current value.
STATE_SCHEMA = "cve_ids array<string>, last_seqs array<long>, last_values array<string>"
# A stream's checkpoint holds its records by bucket, so this number can't change under it.
BUCKETS = 2048
UNSEEN = (-2**63, None)

# What an alert says beside the change itself, from the document of that commit alone.
ALERT_FIELDS = "cvss_score double, cvss_severity string, vendor string, product string, kev_date_added string"
ALERT_SCHEMA = ("cve_id string, seq long, path string, previous_value string, observed_date timestamp, "
                "commit_sha string, " + ALERT_FIELDS)

# Ship the state function by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def walk_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the changes of a bucket's records in one micro-batch and update their state."""
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows.sort_values(["cve_id", "seq", "path"]).drop_duplicates(["cve_id", "seq", "path"])
    known = {cve_id: last for cve_id, *last in zip(*state.get)} if state.exists else {}
    record, cve_ids = pd.factorize(rows["cve_id"])
    applied = np.array([known.get(c, UNSEEN)[0] for c in cve_ids], "int64")
    rows = rows[rows["seq"].to_numpy() > applied[record]]
    if rows.empty:
        return
    first = ~rows["cve_id"].duplicated().to_numpy()
    values = rows["value"].to_numpy(object)
    previous = np.roll(values, 1)
    previous[first] = [known.get(c, UNSEEN)[1] for c in rows["cve_id"][first]]
    changes = rows.assign(previous_value=previous)[values != previous].drop_duplicates(["cve_id", "seq"])
    latest = rows.drop_duplicates("cve_id", keep="last")
    known.update(zip(latest["cve_id"], zip(latest["seq"].tolist(), latest["value"])))
    state.update((list(known), [seq for seq, _ in known.values()], [value for _, value in known.values()]))
    if not changes.empty:
        yield changes


def _changes(observations: DataFrame, fields: str = "") -> DataFrame:
    """The stream of changes among observations, with further fields of their rows."""
    schema = OUTPUT_SCHEMA + fields
    names = [field.split()[0] for field in schema.split(", ")]

    def walk(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        for changes in walk_changes(key, batches, state):
            yield changes[names]

    narrow = observations.select(*[n for n in names if n != "previous_value"])
    bucket = F.pmod(F.xxhash64("cve_id"), F.lit(BUCKETS))
    return narrow.withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        walk, schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def stream_transitions(revision_stream: DataFrame) -> DataFrame:
    """The stream of exploitation changes for a stream of revisions."""
    return _changes(N.exploitation_observations(N.resolve_record_ids(revision_stream)))


def stream_active_alerts(revision_stream: DataFrame) -> DataFrame:
    """An alert for each change of a record to ``active``, with the score, severity,
    vendors, products and known-exploited listing that its file names at that commit."""
    seen = N.exploitation_observations(N.resolve_record_ids(revision_stream), keep=("doc",))
    # Only documents that may cause an alert are looked at any further.
    rec = F.when(F.col("value") == "active", N.record_fields(F.col("doc")))
    seen = seen.withColumn("rec", F.explode(F.array(rec))).drop("doc")
    scores = N.mark_primary(N.cvss_entries(F.col("rec")))
    primary = F.get(F.filter(scores, lambda s: s.getField("is_primary")), F.lit(0))
    labels = labels_from_lists(N.vendor_pairs(F.col("rec")), None)
    seen = seen.withColumns({
        "cvss_score": primary.getField("base_score"), "cvss_severity": primary.getField("base_severity"),
        "vendor": labels["vendor"], "product": labels["product"], "kev_date_added": N.kev_columns(F.col("rec"))[0]})
    return _changes(seen, ", " + ALERT_FIELDS).filter(F.col("value") == "active").select(
        "cve_id", "seq", "path", "previous_value", "observed_date", "commit_sha",
        *[field.split()[0] for field in ALERT_FIELDS.split(", ")])

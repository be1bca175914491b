"""Keyed merges into stored tables: snapshot upserts, child replacement,
primary scores, idempotent history appends and schema evolution.

Plain Parquet has no MERGE, so each merge is a join that produces the whole
new table; jobs write it to a new location and switch over atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cvelake.schemas import PRIMARY_CVSS_COLUMNS, RECORD_TABLE, SNAPSHOT_COLUMNS


def evolve_table(df: DataFrame, schema: T.StructType = RECORD_TABLE) -> DataFrame:
    """Bring a table written at an older schema up to ``schema``: missing
    columns are added as NULL, existing ones are cast, order follows ``schema``.
    Rows are neither added, dropped nor changed."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def upsert_snapshot(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge a snapshot into the record table.

    New ids are inserted; existing ids take every snapshot column from the
    snapshot, NULLs included, and keep all other columns. Ids missing from the
    snapshot are unchanged; nothing is deleted. New rows start with NULL
    derived columns and a false censoring flag.
    """
    records = evolve_table(records)
    snap = snapshot.select("cve_id", *[F.col(c).alias("_s_" + c) for c in SNAPSHOT_COLUMNS],
                           F.lit(True).alias("_in_snap"))
    joined = records.withColumn("_in_store", F.lit(True)).join(snap, "cve_id", "full_outer")
    in_snap = F.coalesce(F.col("_in_snap"), F.lit(False))
    in_store = F.coalesce(F.col("_in_store"), F.lit(False))
    cols = []
    for f in RECORD_TABLE.fields:
        c = f.name
        if c == "cve_id":
            cols.append(F.col(c))
        elif c in SNAPSHOT_COLUMNS:
            cols.append(F.when(in_snap, F.col("_s_" + c)).otherwise(F.col(c)).cast(f.dataType).alias(c))
        elif c == "exploitation_left_censored":
            cols.append(F.when(in_store, F.col(c)).otherwise(F.lit(False)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def replace_children(stored: DataFrame, incoming: DataFrame, ids: DataFrame) -> DataFrame:
    """Replace all stored child rows of each id in ``ids`` with its incoming
    rows (possibly none); other ids keep their stored rows."""
    keep = stored.join(ids.select("cve_id").distinct(), "cve_id", "left_anti")
    return keep.unionByName(incoming.select(*stored.columns))


def attach_primary_cvss(records: DataFrame, scores: DataFrame, keep_stale: bool = True,
                        ids: DataFrame | None = None) -> DataFrame:
    """Copy the primary score row's vector, score, severity, version and source
    onto each record, together and NULLs included.

    A record without a primary row keeps its five stored values when
    ``keep_stale`` is true; otherwise they become NULL for the records in
    ``ids`` (the re-ingested ones) and stay for the rest.
    """
    primary = (scores.filter("is_primary")
               .select("cve_id", F.struct(
                   F.col("vector").alias("cvss_vector"), F.col("base_score").alias("cvss_score"),
                   F.col("base_severity").alias("cvss_severity"), F.col("version").alias("cvss_version"),
                   F.col("source").alias("cvss_source")).alias("_p")))
    joined = records.join(primary, "cve_id", "left")
    if keep_stale or ids is None:
        clear = F.lit(False)
    else:
        joined = joined.join(ids.select("cve_id").distinct().withColumn("_reingested", F.lit(True)),
                             "cve_id", "left")
        clear = F.coalesce(F.col("_reingested"), F.lit(False))
    has = F.col("_p").isNotNull()
    cols = []
    for c in records.columns:
        if c in PRIMARY_CVSS_COLUMNS:
            cols.append(F.when(has, F.col("_p").getField(c))
                        .when(clear, F.lit(None)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def append_history(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Idempotent append: stored rows once each (exact repeats collapse), plus
    incoming rows whose (cve_id, commit_sha) is not stored yet. A stored row
    is never changed, so appending the same rows twice changes nothing."""
    cols = ["cve_id", "seq", "value", "previous_value", "observed_date", "ssvc_timestamp", "commit_sha"]
    stored = history.select(*cols).dropDuplicates(["cve_id", "commit_sha"])
    new = (incoming.select(*cols).dropDuplicates(["cve_id", "commit_sha"])
           .join(stored.select("cve_id", "commit_sha"), ["cve_id", "commit_sha"], "left_anti"))
    return stored.unionByName(new)


def touched_ids(*sources: DataFrame) -> DataFrame:
    """Distinct record ids appearing in any of the given tables."""
    ids = None
    for s in sources:
        part = s.select("cve_id")
        ids = part if ids is None else ids.unionByName(part)
    return ids.filter(F.col("cve_id").isNotNull()).distinct()

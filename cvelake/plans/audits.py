"""Audits and time travel over the stored tables and the revision log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.functions.paths import id_from_path
from cvelake.operators import history as H
from cvelake.operators import normalize as N
from cvelake.plans.backfill import sha_of
from cvelake.plans.store import as_timestamp
from cvelake.schemas import CATALOG_COLUMNS
from cvelake.sources.shards import parse_export_lines
from cvelake.sources.tables import scan_revisions


def skipped_revisions(revisions: DataFrame) -> DataFrame:
    """Record revisions that yield no usable document, with the reason:
    ``deleted`` (NULL content), ``invalid`` (not a valid record document) or
    ``no_id`` (valid, but neither a non-empty ``cveId`` nor the path gives an id)."""
    decoded = N.decode_documents(scan_revisions(revisions))
    doc_id = N._doc_string_id(F.col("doc"))
    has_id = F.coalesce(F.length(doc_id) > 0, F.lit(False)) | id_from_path(F.col("path")).isNotNull()
    reason = (F.when(F.col("content").isNull(), F.lit("deleted"))
              .when(~F.col("valid"), F.lit("invalid"))
              .when(~has_id, F.lit("no_id")))
    return (decoded.select("seq", "path", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def orphan_history_ids(history: DataFrame, records: DataFrame) -> DataFrame:
    """Ids with exploitation history but no record row: (cve_id, history_rows,
    last_value), with repeated log rows counted once."""
    distinct = history.distinct()
    per_id = distinct.groupBy("cve_id").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.max_by(F.col("value"), F.struct("observed_date", "seq")).alias("last_value"))
    return per_id.join(records.select("cve_id"), "cve_id", "left_anti")


def records_as_of(revisions: DataFrame, at: int, now) -> DataFrame:
    """The record snapshot rows as they stood at commit ``at``."""
    sha = sha_of(revisions, at)
    return N.record_snapshot(H.snapshot_as_of(revisions, at), sha, as_timestamp(now))


def compare_records(rebuilt: DataFrame, stored: DataFrame, leave_out: tuple[str, ...] = ()) -> DataFrame:
    """Records on which two record tables disagree: (cve_id, status, differing).

    ``status`` is ``missing`` (only rebuilt), ``extra`` (only stored) or ``differs``, with
    the names of the differing columns in alphabetical order. Columns that both have are
    compared; NULL equals only NULL.
    """
    columns = sorted(set(rebuilt.columns) & set(stored.columns) - {"cve_id", *leave_out})
    new = rebuilt.select("cve_id", F.struct(*columns).alias("new"))
    old = stored.select("cve_id", F.struct(*columns).alias("old"))
    names = F.filter(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in columns]),
                     lambda c: c.isNotNull())
    status = (F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "extra")
              .when(F.size("names") > 0, "differs"))
    nothing = F.array().cast("array<string>")
    return (new.join(old, "cve_id", "full_outer").withColumn("names", names).withColumn("status", status)
            .filter(F.col("status").isNotNull())
            .select("cve_id", "status", F.when(F.col("status") == "differs", F.col("names")).otherwise(nothing)
                    .alias("differing")))


def export_diff(old: DataFrame, new: DataFrame, shard_count: int = 12) -> DataFrame:
    """The records on which two exports, given as lines, disagree: (cve_id, change,
    differing, old_lines, new_lines).

    Rows compare by the values of their fields, not by the text of their lines. A record is
    ``added``, ``removed`` or ``changed``; for a changed one ``differing`` names the fields
    that take other values. An export may hold a record more than once, and records
    without an id count as one. Only the lines of differing records are gathered.
    """
    sides = [parse_export_lines(lines, shard_count, keep=("line_no", "line")).withColumn("is_new", F.lit(is_new))
             for lines, is_new in ((old, False), (new, True))]
    rows = sides[0].unionByName(sides[1])
    balance = F.sum(F.when(F.col("is_new"), 1).otherwise(-1))
    uneven = rows.groupBy(*CATALOG_COLUMNS).agg(balance.alias("balance")).filter("balance <> 0")
    ids = uneven.select(F.col("cve_id").alias("id")).distinct()
    rows = rows.join(ids, F.col("cve_id").eqNullSafe(F.col("id")), "left_semi")

    def lines(is_new: bool):
        found = F.collect_list(F.when(F.col("is_new") == F.lit(is_new), F.struct("line_no", "line")))
        return F.transform(F.array_sort(found), lambda x: x.getField("line"))

    def values(column: str, is_new: bool):
        # In a struct, so that NULL is a value too.
        return F.collect_set(F.when(F.col("is_new") == F.lit(is_new), F.struct(column)))

    fields = sorted(c for c in CATALOG_COLUMNS if c != "cve_id")
    per_id = rows.groupBy("cve_id").agg(
        lines(False).alias("old_lines"), lines(True).alias("new_lines"),
        *[F.struct(values(c, False).alias("old"), values(c, True).alias("new")).alias(f"_{c}") for c in fields])
    names = F.filter(F.array(*[F.when(
        (F.size(F.array_except(f"_{c}.old", f"_{c}.new")) > 0) | (F.size(F.array_except(f"_{c}.new", f"_{c}.old")) > 0),
        F.lit(c)) for c in fields]), lambda c: c.isNotNull())
    change = (F.when(F.size("old_lines") == 0, "added").when(F.size("new_lines") == 0, "removed").otherwise("changed"))
    return per_id.withColumn("change", change).select(
        "cve_id", "change", F.when(F.col("change") == "changed", names).otherwise(F.array().cast("array<string>"))
        .alias("differing"), "old_lines", "new_lines")

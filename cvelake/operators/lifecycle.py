"""Lifecycle columns derived from the exploitation change log: first
milestones, left censoring and day counts.

Every aggregate here is a plain ``groupBy`` with partial aggregation, so a
record with a very long history is reduced inside each task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.functions.dates import utc_date, written_date

MILESTONE_STATES = {"first_none_date": "none", "first_poc_date": "poc", "first_active_date": "active"}


def first_milestones(history: DataFrame) -> DataFrame:
    """(cve_id, first_none_date, first_poc_date, first_active_date): the least
    observed date among rows whose value is exactly that state."""
    return history.groupBy("cve_id").agg(*[
        F.min(F.when(F.col("value") == F.lit(state), F.col("observed_date"))).alias(name)
        for name, state in MILESTONE_STATES.items()])


def left_censoring(history: DataFrame) -> DataFrame:
    """(cve_id, exploitation_left_censored): true when the earliest row (least
    observed date, then least seq) has no previous value and is not ``none``."""
    first = F.min_by(F.struct("value", "previous_value"), F.struct("observed_date", "seq"))
    return (history.groupBy("cve_id").agg(first.alias("f"))
            .select("cve_id", (F.col("f.previous_value").isNull()
                               & ~F.col("f.value").eqNullSafe(F.lit("none"))).alias("exploitation_left_censored")))


def _nonnegative_days(end, start):
    d = F.datediff(end, start)
    return F.when(d >= 0, d).cast("int")


def transition_days(milestones: DataFrame) -> DataFrame:
    """Calendar days (UTC dates) from first none and first poc to first active;
    NULL when a date is missing or the difference is negative."""
    active = utc_date(F.col("first_active_date"))
    return milestones.select(
        "cve_id",
        _nonnegative_days(active, utc_date(F.col("first_none_date"))).alias("days_none_to_active"),
        _nonnegative_days(active, utc_date(F.col("first_poc_date"))).alias("days_poc_to_active"))


def publish_days(date_published, first_active_date):
    """Days from the publication date as written to the UTC date of first
    activity; negative becomes 0; NULL when either is missing or invalid."""
    d = F.datediff(utc_date(first_active_date), written_date(date_published))
    return F.when(d < 0, F.lit(0)).otherwise(d).cast("int")


def publish_to_active_days(records: DataFrame, milestones: DataFrame) -> DataFrame:
    """(cve_id, days_publish_to_active) for every record row."""
    joined = records.select("cve_id", "date_published").join(
        milestones.select("cve_id", "first_active_date"), "cve_id", "left")
    return joined.select("cve_id", publish_days(F.col("date_published"), F.col("first_active_date"))
                         .alias("days_publish_to_active"))


def lifecycle_one_pass(history: DataFrame) -> DataFrame:
    """The six history-only lifecycle columns per record, in a single ``groupBy``."""
    first = F.min_by(F.struct("value", "previous_value"), F.struct("observed_date", "seq"))
    agg = history.groupBy("cve_id").agg(
        *[F.min(F.when(F.col("value") == F.lit(s), F.col("observed_date"))).alias(n)
          for n, s in MILESTONE_STATES.items()],
        first.alias("_first"))
    active = utc_date(F.col("first_active_date"))
    return agg.select(
        "cve_id", *MILESTONE_STATES.keys(),
        (F.col("_first.previous_value").isNull()
         & ~F.col("_first.value").eqNullSafe(F.lit("none"))).alias("exploitation_left_censored"),
        _nonnegative_days(active, utc_date(F.col("first_none_date"))).alias("days_none_to_active"),
        _nonnegative_days(active, utc_date(F.col("first_poc_date"))).alias("days_poc_to_active"),
    )


def attach_lifecycle(records: DataFrame, history: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Recompute the seven lifecycle columns of ``records`` from ``history``.

    For rows whose id is selected (all ids when ``ids`` is None) and has
    history, the columns are recomputed from its whole history; publication
    days use the record's own ``date_published``. Other rows keep what they
    had. History ids without a record row add nothing. The record table keeps
    its columns and row count.
    """
    hist = history if ids is None else history.join(ids.select("cve_id").distinct(), "cve_id", "left_semi")
    derived = lifecycle_one_pass(hist).withColumn("_has_history", F.lit(True))
    joined = records.join(derived.select("cve_id", *[F.col(c).alias("_new_" + c) for c in derived.columns
                                                      if c != "cve_id"]), "cve_id", "left")
    has = F.coalesce(F.col("_new__has_history"), F.lit(False))
    new_pub = publish_days(F.col("date_published"), F.col("_new_first_active_date"))
    cols = []
    for c in records.columns:
        if c == "days_publish_to_active":
            cols.append(F.when(has, new_pub).otherwise(F.col(c)).alias(c))
        elif c in ("first_none_date", "first_poc_date", "first_active_date", "exploitation_left_censored",
                   "days_none_to_active", "days_poc_to_active"):
            cols.append(F.when(has, F.col("_new_" + c)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)

"""Forecasting which records will be exploited next, from how earlier ones fared.

Time is cut into periods as long as the forecast reaches, counted backwards from the
moment of the forecast. At the end of each past period every record not exploited so far
had an assessment and a number of observations, and the period after shows whether it
became exploited. The shares found that way are the forecast for the records of today.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A share found in few records counts only in part; the rest comes from the larger group
# they belong to. With this many records, it counts half.
HALF_TRUSTED = 50


def periods(observations: DataFrame, cut: datetime, horizon: timedelta) -> DataFrame:
    """(cve_id, period, assessment, seen, exploited, follows): each record at the end of each
    period since it was first observed. Period 0 ends at ``cut``, and period 1 one horizon earlier.

    ``exploited`` says whether the record had been seen active by then, and ``follows`` whether
    it was in the period after; for period 0, that one lies ahead of ``cut``.
    """
    micros = F.unix_micros(F.lit(cut).cast("timestamp")) - F.unix_micros("observed_date")
    period = F.floor(micros / F.lit(horizon // timedelta(microseconds=1))).cast("int")
    # At most one row per record and period from here on, however often a record was observed.
    found = (observations.select("cve_id", "observed_date", "seq", "path", "value", period.alias("period"))
             .filter("period >= -1").groupBy("cve_id", "period")
             .agg(F.max_by("value", F.struct("observed_date", "seq", "path")).alias("value"),
                  F.count("*").alias("n"), F.max(F.col("value") == "active").alias("active")))
    spans = found.groupBy("cve_id").agg(F.max("period").alias("first")).filter("first >= 0")
    every = spans.select("cve_id", F.explode(F.sequence(F.lit(-1), "first")).alias("period"))
    by_time = Window.partitionBy("cve_id").orderBy(F.desc("period"))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.lower(F.trim(F.last("value", ignorenulls=True).over(so_far)))
    return (every.join(found, ["cve_id", "period"], "left")
            .select("cve_id", "period",
                    F.when(value.isin("none", "poc"), value).otherwise("other").alias("assessment"),
                    F.floor(F.log2(F.sum("n").over(so_far))).cast("int").alias("seen"),
                    F.coalesce(F.max("active").over(so_far), F.lit(False)).alias("exploited"),
                    F.coalesce(F.lead("active").over(by_time), F.lit(False)).alias("follows"))
            .filter("period >= 0"))


def shares(table: DataFrame) -> DataFrame:
    """(assessment, seen, probability): how often records became exploited within one period,
    per assessment and number of observations (its binary logarithm, rounded down).

    ``table`` has rows of ``periods``; those of period 0 teach nothing, but their groups get a
    share too. A group's share is drawn towards that of its assessment, and that one towards
    the share of all.
    """
    def drawn(events: Column, n: Column, towards: Column) -> Column:
        return (events + HALF_TRUSTED * towards) / (n + HALF_TRUSTED)

    # At most three assessments and 64 numbers of observations.
    is_past = F.col("period") > 0
    groups = table.groupBy("assessment", "seen").agg(
        F.count_if(is_past).alias("n"), F.count_if(is_past & F.col("follows")).alias("events"))
    one, everything = Window.partitionBy("assessment"), Window.partitionBy(F.lit(1))
    overall = F.coalesce(F.try_divide(F.sum("events").over(everything), F.sum("n").over(everything)), F.lit(0.0))
    by_assessment = drawn(F.sum("events").over(one), F.sum("n").over(one), overall)
    return groups.select("assessment", "seen", drawn(F.col("events"), F.col("n"), by_assessment).alias("probability"))


def exploitation_forecast(observations: DataFrame, newest: datetime, cut: datetime | None = None,
                          horizon: timedelta = timedelta(days=90)) -> DataFrame:
    """(cve_id, probability, became_active): for each record observed up to ``cut`` and never
    active by then, how likely it is to be seen active within ``horizon`` after it.

    ``newest`` is the time of the newest commit, and ``cut`` one horizon earlier by default.
    ``became_active`` tells what happened, or is NULL if the horizon isn't over at ``newest``.
    Nothing later than ``cut`` affects the probability. Without a full period of earlier
    history there is nothing to learn from, and every probability is 0.
    """
    cut = cut or newest - horizon
    table = periods(observations, cut, horizon).filter(~F.col("exploited"))
    known = cut + horizon <= newest
    return (table.filter("period = 0").join(F.broadcast(shares(table)), ["assessment", "seen"])
            .select("cve_id", "probability",
                    (F.col("follows") if known else F.lit(None).cast("boolean")).alias("became_active")))

"""Canned reports over the record table and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cvelake.functions.dates import utc_date, written_date
from cvelake.functions.ranking import with_rank
from cvelake.operators.lifecycle import publish_days
from cvelake.operators.search import active_since_order, any_substring


def active_high_severity(records: DataFrame, min_score: float = 7.0) -> DataFrame:
    """Records exploited now with a primary score of at least ``min_score``, with
    days from publication to first activity; newest first activity first."""
    hits = records.filter((F.col("exploitation") == F.lit("active"))
                          & F.coalesce(F.col("cvss_score") >= F.lit(min_score), F.lit(False)))
    ranked = with_rank(hits.select("cve_id", "cvss_score", "first_active_date", "days_publish_to_active"),
                       [F.col("first_active_date").desc_nulls_last(), F.col("cve_id").asc()])
    return ranked.select("rank", "cve_id", "cvss_score", "first_active_date", "days_publish_to_active")


def vendor_exploitation_search(catalog: DataFrame, vendors: str) -> DataFrame:
    """Catalog rows of the given vendors (pipe-separated terms, any case) that are
    actively exploited now, newest first activity first."""
    hits = catalog.filter(any_substring("vendor", vendors)
                          & F.coalesce(F.col("exploitation") == F.lit("active"), F.lit(False)))
    ranked = with_rank(hits.select("cve_id", "vendor", "product", "first_active_date", "exploitation"),
                       active_since_order(True))
    return ranked.select("rank", "cve_id", "vendor", "product", "first_active_date")


def kev_listing_lag(records: DataFrame, milestones: DataFrame) -> DataFrame:
    """Per record with a known-exploited listing date, the days from its first
    observed active exploitation to the listing, to measure how far the
    listing trails what the enrichment history saw.

    ``records`` carry ``cve_id`` and ``kev_date_added`` (the listing date as
    written); ``milestones`` carry ``cve_id`` and ``first_active_date``. The
    listing date is read as written, the activity date as its UTC date. A
    negative lag means the record was listed before it was seen active; the
    lag is NULL when the record was never seen active. Rows whose listing text
    is not a date are left out. One row per record, joined one-to-one.
    """
    listed = (records.select("cve_id", "kev_date_added",
                             written_date(F.col("kev_date_added")).alias("_listed"))
              .filter(F.col("_listed").isNotNull()))
    joined = listed.join(milestones.select("cve_id", "first_active_date"), "cve_id", "left")
    return joined.select(
        "cve_id", "kev_date_added", "first_active_date",
        F.datediff(F.col("_listed"), utc_date(F.col("first_active_date"))).cast("int")
        .alias("days_active_to_listing"))


def exploitation_latency_by_vendor(products: DataFrame, records: DataFrame, milestones: DataFrame) -> DataFrame:
    """Per vendor, how many of its records were ever seen actively exploited
    and how many days publication took to reach first activity.

    ``products`` are (cve_id, vendor) pairs; vendor names are trimmed, blank
    and NULL ones are left out, and a record counts once per vendor however
    many of its products it lists. ``records`` carry ``date_published``;
    ``milestones`` carry ``first_active_date``. Days follow the stored column:
    publication date as written to the UTC date of first activity, early
    activity counted as zero. The day statistics cover ever-active records
    with a valid publication date; the median and 90th percentile are exact.

    The pairs are de-duplicated on (vendor, cve_id), so one large vendor is
    spread by record across tasks; the per-vendor aggregates are all partial,
    and the exact percentiles keep one count per distinct day value, so no
    task holds a vendor's records.
    """
    vendor = F.trim(F.col("vendor"))
    pairs = (products.select("cve_id", vendor.alias("vendor"))
             .filter(F.coalesce(F.length("vendor") > 0, F.lit(False)))
             .dropDuplicates(["vendor", "cve_id"]))
    days = (records.select("cve_id", "date_published")
            .join(milestones.select("cve_id", "first_active_date"), "cve_id", "left")
            .select("cve_id", F.col("first_active_date").isNotNull().alias("_active"),
                    publish_days(F.col("date_published"), F.col("first_active_date")).alias("_days")))
    joined = pairs.join(days, "cve_id", "left")
    active = F.coalesce(F.col("_active"), F.lit(False))
    return joined.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(active, F.lit(1))).alias("ever_active"),
        F.count("_days").alias("with_days"),
        F.min("_days").alias("min_days"),
        F.percentile(F.col("_days"), F.lit(0.5)).alias("median_days"),
        F.percentile(F.col("_days"), F.lit(0.9)).alias("p90_days"),
        F.max("_days").alias("max_days"),
        F.avg("_days").alias("mean_days"),
    )


def exploitation_survival(records: DataFrame, today) -> DataFrame:
    """Per severity, the share of records not exploited yet so many days after publication:
    (cvss_severity, day, at_risk, events, survival), one row per day on which a record of
    the severity was first exploited.

    The estimate is Kaplan and Meier's. Records without activity count as long as they
    were watched, up to ``today`` (a date column). Left out are records that were exploited
    before the history began, and those without a first assessment or a valid
    publication date. Records without a severity are a group of their own.
    """
    published = written_date(F.col("date_published"))
    watched = records.filter(F.col("first_none_date").isNotNull() & published.isNotNull()
                             & ~F.col("exploitation_left_censored"))
    is_event = F.col("first_active_date").isNotNull()
    day = F.when(is_event, F.col("days_publish_to_active")).otherwise(F.greatest(F.datediff(today, published), F.lit(0)))
    # At most one row per severity and day from here on.
    days = watched.groupBy("cvss_severity", day.cast("int").alias("day")).agg(
        F.count("*").alias("n"), F.count_if(is_event).alias("events"))
    later = Window.partitionBy("cvss_severity").orderBy(F.desc("day"))
    so_far = Window.partitionBy("cvss_severity").orderBy("day")
    risks = days.withColumn("at_risk", F.sum("n").over(later)).filter("events > 0")
    return risks.select("cvss_severity", "day", "at_risk", "events",
                        F.product(1 - F.col("events") / F.col("at_risk")).over(so_far).alias("survival"))


def exploitation_trend(changes: DataFrame) -> DataFrame:
    """Per calendar month (UTC) and exploitation value, how many records had the value when
    the month ended and how often one entered it: (month, exploitation, records, entered).

    ``changes`` are rows of ``detect_transitions``. Months without changes and zeros are
    written out. A record has the value of its latest change by time, then by commit.
    """
    month = F.trunc(utc_date(F.col("observed_date")), "month")
    dated = changes.select("cve_id", "seq", "observed_date", F.col("value").alias("exploitation"), month.alias("month"))
    # A record's value at the end of each month in which it changed.
    ends = dated.groupBy("cve_id", "month").agg(
        F.max_by("exploitation", F.struct("observed_date", "seq")).alias("exploitation"))
    before = F.lag("exploitation").over(Window.partitionBy("cve_id").orderBy("month"))
    moves = ends.withColumn("before", before).select("month", F.explode(F.array(
        F.struct("exploitation", F.lit(1).alias("by")), F.struct(F.col("before").alias("exploitation"), F.lit(-1).alias("by"))
    )).alias("move")).filter("move.exploitation is not null")
    moved = moves.groupBy("month", "move.exploitation").agg(F.sum("move.by").alias("by"))
    entered = dated.groupBy("month", "exploitation").agg(F.count("*").alias("entered"))
    span = dated.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    months = F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"), F.expr("interval 1 month"))
    # Every value in every month; only counts per value and month meet here.
    grid = entered.select("exploitation").distinct().select("exploitation", F.explode(months).alias("month"))
    counts = grid.join(moved, ["month", "exploitation"], "left").join(entered, ["month", "exploitation"], "left")
    so_far = Window.partitionBy("exploitation").orderBy("month")
    return counts.select("month", "exploitation", F.coalesce(F.sum("by").over(so_far), F.lit(0)).alias("records"),
                         F.coalesce("entered", F.lit(0)).alias("entered"))


def exposures(changes: DataFrame) -> DataFrame:
    """(cve_id, start, end): when each record was actively exploited; ``end`` is NULL if it
    still is. A record has the value of its latest change by time, then by commit."""
    moments = changes.groupBy("cve_id", "observed_date").agg(F.max_by("value", "seq").alias("value"))
    one = Window.partitionBy("cve_id").orderBy("start")
    is_active = F.col("value") == "active"
    turns = (moments.select("cve_id", F.col("observed_date").alias("start"), is_active.alias("active"))
             .withColumn("before", F.lag("active", 1, False).over(one)).filter("active <> before")
             .withColumn("end", F.lead("start").over(one)))
    return turns.filter("active").select("cve_id", "start", "end")


def product_exposure_periods(changes: DataFrame, vendor_products: DataFrame) -> DataFrame:
    """Unbroken periods in which a product had actively exploited records: (vendor, product,
    started_at, ended_at, records, peak).

    ``records`` counts the records exposed during the period, ``peak`` the most at one
    moment. A period goes on if one record's exposure begins just when another's ends.
    """
    pair = F.struct("vendor", "product").alias("pair")
    exposed = vendor_products.select("cve_id", pair).distinct().join(exposures(changes), "cve_id")
    edges = exposed.select("pair", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("by"))
    )).alias("edge")).filter("edge.at is not null")
    one = Window.partitionBy("pair").orderBy("at")
    counts = (edges.groupBy("pair", "edge.at").agg(F.sum("edge.by").alias("by"))
              .withColumn("exposed", F.sum("by").over(one)).withColumn("before", F.col("exposed") - F.col("by")))
    begins = ((F.col("before") == 0) & (F.col("exposed") > 0)).cast("int")
    counts = counts.withColumn("period", F.sum(begins).over(one))
    starts = exposed.join(counts.select("pair", F.col("at").alias("start"), "period"), ["pair", "start"])
    records = starts.groupBy("pair", "period").agg(F.countDistinct("cve_id").alias("records"))
    periods = counts.groupBy("pair", "period").agg(
        F.min("at").alias("started_at"), F.min(F.when(F.col("exposed") == 0, F.col("at"))).alias("ended_at"),
        F.max("exposed").alias("peak"))
    return periods.join(records, ["pair", "period"]).select(
        "pair.vendor", "pair.product", "started_at", "ended_at", "records", "peak")

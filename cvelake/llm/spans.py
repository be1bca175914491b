"""Places of regular expression matches in a text, with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, end: int>>"
# Matches are placed in runs of this many. An array is copied for each element added to it,
# so long ones are put together from short ones.
RUN = 128


def once(value: Column, use) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_runs(array: Column) -> Column:
    """An array that isn't empty, cut into arrays of RUN elements and a rest."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(array) - 1) / RUN)),
                       lambda i: F.slice(array, (i * RUN + 1).cast("int"), F.lit(RUN)))


def _running(steps: Column, start: Column, add) -> Column:
    """The array of what ``add`` gives for each step and the place before it, which every
    step moves on by its gap and size."""
    def next_one(done: Column, step: Column) -> Column:
        at = done["at"] + step["gap"] + F.coalesce(step["size"], F.lit(0))
        return F.struct(at.alias("at"), F.concat(done["spans"], add(step, done["at"])).alias("spans"))

    nothing = F.struct(start.cast("int").alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(steps, nothing, next_one, lambda done: done["spans"])


def match_spans(text: Column, pattern: Column, value_group: int = 0, min_length: int = 0) -> Column:
    """Array of (start, end) of all matches of ``pattern``, leftmost and non-overlapping,
    in code points, end exclusive. Matches whose group ``value_group`` is shorter than
    ``min_length`` are dropped after matching. The pattern must not match nothing."""
    # The text between the matches and the matches themselves alternate, so their
    # lengths add up to the places.
    parts = {"gap": F.split(text, pattern, -1), "size": F.regexp_extract_all(text, pattern, F.lit(0))}
    if value_group:
        parts["value"] = F.regexp_extract_all(text, pattern, F.lit(value_group))
    judged = "value" if value_group else "size"
    steps = F.arrays_zip(*[F.transform(found, F.length).alias(name) for name, found in parts.items()])
    steps = steps.cast(f"array<struct<{', '.join(f'{name}: int' for name in parts)}>>")

    def match(step: Column, at: Column) -> Column:
        start = at + step["gap"]
        span = F.array(F.struct(start.alias("start"), (start + step["size"]).alias("end"))).cast(SPANS)
        return F.when(step[judged] >= min_length, span).otherwise(F.array().cast(SPANS))

    def placed(runs: Column) -> Column:
        # A run as one step: how far it moves the place.
        lengths = F.transform(runs, lambda run: F.struct(F.aggregate(
            run, F.lit(0), lambda n, s: n + s["gap"] + F.coalesce(s["size"], F.lit(0))).alias("gap"), F.lit(0).alias("size")))
        starts = _running(lengths, F.lit(0), lambda _, at: F.array(F.struct(at.alias("start"), at.alias("end"))).cast(SPANS))
        return F.flatten(F.zip_with(runs, starts, lambda run, first: _running(run, first["start"], match)))

    return once(once(steps, in_runs), placed)

"""Revision history: ranges, snapshots as of a commit, net changes and
change detection along each record's commit order.

Ordering follows ``seq`` (commit position) and then ``path``; commit times
never order anything here because commit clocks can run backwards.

Hot keys. One record or one path may hold a large share of all revisions
(a bot rewriting the same file). Every per-key walk here is therefore split
into chunks of ``commits_per_chunk`` consecutive commits: the window runs per
(key, chunk), so no task holds more than one chunk of one key, and the value
carried across a chunk boundary comes from a small per-(key, chunk) aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cvelake.functions.paths import is_record_path
from cvelake.session import ensure_checkpoint_dir

DEFAULT_COMMITS_PER_CHUNK = 65536


def _chunk(seq: Column, commits_per_chunk: int) -> Column:
    return F.floor(seq / F.lit(commits_per_chunk)).cast("long")


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder, for steps that read them twice."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def record_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions of record-shaped paths only."""
    return revisions.filter(is_record_path(F.col("path")))


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """One row per (seq, path): rows equal in both are replays of the same change."""
    return revisions.dropDuplicates(["seq", "path"])


def revision_range(revisions: DataFrame, since: int | None, until: int | None) -> DataFrame:
    """Revisions with ``since < seq <= until``; a NULL bound is open. The filter
    is on a plain column, so it reaches the Parquet scan as pushed filters."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col("seq") > F.lit(since))
    if until is not None:
        cond = cond & (F.col("seq") <= F.lit(until))
    return revisions.filter(cond)


def snapshot_as_of(revisions: DataFrame, at: int) -> DataFrame:
    """Every record file as it stood at commit ``at``: (path, seq, content).

    The latest revision not after ``at`` wins per path; a deletion removes
    the path. Content is returned as written, broken or not, so an older
    valid version never replaces a newer broken one.
    """
    upto = record_revisions(revision_range(revisions, None, at))
    # The latest revisions are found without their texts, and only their texts are moved.
    latest = upto.groupBy("path").agg(F.max("seq").alias("seq"))
    return (upto.select("path", "seq", "content").filter(F.col("content").isNotNull())
            .join(latest, ["path", "seq"], "left_semi").dropDuplicates(["path"]))


def changed_paths(revisions: DataFrame, since: int | None, until: int) -> DataFrame:
    """Record paths whose content differs between the trees at ``since`` and ``until``.

    An absent path counts as NULL content. Texts are compared by their
    fingerprints, taken before the shuffle, so no text is moved.
    """
    upto = record_revisions(revision_range(revisions, None, until))
    before = F.lit(False) if since is None else F.col("seq") <= F.lit(since)
    prints = upto.select("path", "seq", content_fingerprint(F.col("content")).alias("print"))
    states = prints.groupBy("path").agg(
        F.max_by(F.col("print"), F.col("seq")).alias("new"),
        F.max_by(F.struct("print"), F.when(before, F.col("seq"))).alias("old"),
    )
    return states.filter(~F.col("old.print").eqNullSafe(F.col("new"))).select("path")


def content_fingerprint(content: Column) -> Column:
    """SHA-256 (hex) of a file's content; NULL for a deleted or absent file."""
    return F.sha2(content, 256)


def tree_fingerprints(tree: DataFrame) -> DataFrame:
    """(path, fingerprint) of a tree given as (path, content), e.g. ``snapshot_as_of``."""
    return tree.select("path", content_fingerprint(F.col("content")).alias("fingerprint"))


def changed_since(revisions: DataFrame, since: int, until: int, fingerprints: DataFrame) -> DataFrame:
    """Net-changed record paths of ``(since, until]`` with their (path, fingerprint) at
    ``until``, NULL for a deleted file.

    ``fingerprints`` are the tree's (path, fingerprint) at ``since``. Only the
    range is read: each touched path's last revision in it gives its new
    fingerprint, and the path changed when that differs from the stored one
    (an absent path counts as NULL), so a change reverted within the range is
    no change.
    """
    prints = record_revisions(revision_range(revisions, since, until)).select(
        "path", "seq", content_fingerprint(F.col("content")).alias("f"))
    touched = (prints.groupBy("path").agg(F.max_by(F.struct("f"), F.col("seq")).alias("v"))
               .select("path", F.col("v.f").alias("fingerprint")))
    joined = touched.join(fingerprints.withColumnRenamed("fingerprint", "old"), "path", "left")
    return joined.filter(~F.col("old").eqNullSafe(F.col("fingerprint"))).select("path", "fingerprint")


def with_changes(fingerprints: DataFrame, changed: DataFrame) -> DataFrame:
    """The tree's fingerprints after the changes that ``changed_since`` found."""
    kept = fingerprints.join(changed.select("path"), "path", "left_anti")
    return kept.unionByName(changed.filter(F.col("fingerprint").isNotNull()))


def carry_across_chunks(rows: DataFrame, key: list[str], value: str, commits_per_chunk: int,
                        seed: DataFrame | None = None, seed_value: str | None = None,
                        stored: bool = False) -> DataFrame:
    """For each row, the ``value`` of the previous row of its key in (seq, path)
    order, as ``previous``; the first row of a key takes the seed, if any.

    Rows must carry ``seq`` and ``path``. The walk runs per (key, chunk) with a
    window; each chunk's first row takes the last value of the key's nearest
    earlier chunk, computed from a pre-aggregated (key, chunk) table. Rows read from
    files need no checkpoint: say so with ``stored``.
    """
    part = [*key, "_chunk"]
    # One shuffle of the full rows, for the window. The rows are narrow (no
    # document text) but expensive to derive: checkpoint them once so the
    # window and the chunk aggregate do not both re-read and re-parse the
    # revision log, and so the walk restarts from here if executors are lost.
    rows = rows if stored else checkpointed(rows)
    parted = (rows.withColumn("_chunk", _chunk(F.col("seq"), commits_per_chunk))
              .repartition(*[F.col(c) for c in part]))
    w = Window.partitionBy(*part).orderBy("seq", "path")
    with_lag = parted.withColumn("_in_chunk", F.lag(F.struct(F.col(value).alias("v"))).over(w))

    # Partial aggregation map-side: only one row per (key, chunk) and task is shuffled.
    last = (rows.withColumn("_chunk", _chunk(F.col("seq"), commits_per_chunk))
            .groupBy(*part).agg(F.max_by(F.col(value), F.struct("seq", "path")).alias("_last")))
    carry = last.withColumn(
        "_carry", F.lag(F.struct(F.col("_last").alias("v"))).over(Window.partitionBy(*key).orderBy("_chunk")))
    if seed is not None:
        seeds = seed.select(*key, F.struct(F.col(seed_value).alias("v")).alias("_seed"))
        carry = carry.join(seeds, key, "left").withColumn("_carry", F.coalesce("_carry", "_seed"))
    carry = carry.select(*part, "_carry").repartition(*[F.col(c) for c in part])
    joined = with_lag.join(carry, part, "left")
    prev = F.coalesce(F.col("_in_chunk"), F.col("_carry"))
    return joined.withColumn("previous", prev.getField("v")).drop("_in_chunk", "_carry")


def detect_transitions(observations: DataFrame, seed: DataFrame | None = None,
                       commits_per_chunk: int = DEFAULT_COMMITS_PER_CHUNK) -> DataFrame:
    """Exploitation status changes per record, in commit order.

    ``observations`` are ``exploitation_observations`` rows. A row is a change
    when its value differs from the record's current value (case-sensitive);
    a record's first row is a change with a NULL previous value unless
    ``seed`` (cve_id, value) gives the value stored before this range.
    Revisions without a value are absent from the input, so they neither
    change nor reset the current value. Replayed rows compare equal to their
    original and are never changes. Of several changes in one commit only the
    first by path is output, though each still moves the current value.
    """
    with_prev = carry_across_chunks(observations, ["cve_id"], "value", commits_per_chunk,
                                    seed=seed, seed_value="value")
    changes = with_prev.filter(~F.col("value").eqNullSafe(F.col("previous")))
    first_in_commit = Window.partitionBy("cve_id", "_chunk", "seq").orderBy("path")
    return (changes.withColumn("_n", F.row_number().over(first_in_commit))
            .filter(F.col("_n") == 1)
            .select("cve_id", "seq", "path", "value", F.col("previous").alias("previous_value"),
                    "observed_date", "ssvc_timestamp", "commit_sha"))


def matching_lines(content: Column, pattern: str) -> Column:
    """The lines (split on line feed) that contain ``pattern`` as literal text, in order."""
    return F.coalesce(
        F.filter(F.split(content, "\n", -1), lambda line: F.instr(line, pattern) > 0),
        F.array().cast("array<string>"))


def changed_line_revisions(revisions: DataFrame, pattern: str = "Exploitation",
                           commits_per_chunk: int = DEFAULT_COMMITS_PER_CHUNK) -> DataFrame:
    """Revisions whose list of lines containing ``pattern`` differs from the
    same path's previous revision (a path's first revision compares with an
    empty list; a deletion has an empty list). Returns (seq, path).

    Lists are compared, not text diffs, so a matching line that only moves is
    ignored. A cheap prefilter: a revision it drops can still matter, for
    example one that repairs broken JSON without touching the matched line.
    """
    lines = (record_revisions(revisions)
             .select("seq", "path", matching_lines(F.col("content"), pattern).alias("lines")))
    with_prev = carry_across_chunks(lines, ["path"], "lines", commits_per_chunk)
    empty = F.array().cast("array<string>")
    # A replayed row equals its original, so it is never a change and needs no dedup.
    changed = with_prev.filter(F.col("lines") != F.coalesce(F.col("previous"), empty))
    return changed.select("seq", "path")


def latest_state(history: DataFrame) -> DataFrame:
    """Each record's value at its greatest observed date, ties broken by the greatest seq."""
    return history.groupBy("cve_id").agg(
        F.max_by(F.col("value"), F.struct("observed_date", "seq")).alias("value"))


def resume_seed(history: DataFrame) -> DataFrame:
    """Each record's value at its greatest seq: commit order alone decides, so
    the seed does not depend on where earlier runs cut their batches."""
    return history.groupBy("cve_id").agg(
        F.max("seq").alias("seq"), F.max_by(F.col("value"), F.col("seq")).alias("value"))

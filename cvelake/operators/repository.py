"""The revision log of a record repository, from its stored commits, directories and files.

A branch's history is the chain of first parents from its newest commit. Chains are
followed in strides of 1, 2, 4 ... commits, so their length costs only its logarithm in
steps. Each commit's root directory is compared with its first parent's, and only
directories that differ are opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.functions.paths import is_record_path
from cvelake.operators.history import checkpointed

RECORD_DEPTH = 3  # names in the path of a record file


def first_parent_chains(commits: DataFrame, branches: DataFrame) -> DataFrame:
    """(branch, commit_sha, seq) of every commit on a branch's chain of first parents, the
    oldest one numbered 1."""
    strides = []
    stride = checkpointed(commits.select("commit_sha", F.get("parents", F.lit(0)).alias("up"))
                          .filter(F.col("up").isNotNull()))
    while not stride.isEmpty():
        strides.append(stride)
        onward = stride.select(F.col("commit_sha").alias("up"), F.col("up").alias("onward"))
        stride = checkpointed(stride.join(onward, "up").select("commit_sha", F.col("onward").alias("up")))
    found = branches.select("branch", "commit_sha", F.lit(0).cast("long").alias("back"))
    # Every distance is a sum of different strides, so each commit is reached once.
    for k in reversed(range(len(strides))):
        further = found.join(strides[k], "commit_sha").select("branch", F.col("up").alias("commit_sha"),
                                                              (F.col("back") + 2**k).alias("back"))
        found = checkpointed(found.unionByName(further))
    lengths = found.groupBy("branch").agg(F.max("back").alias("length"))
    return found.join(lengths, "branch").select("branch", "commit_sha", (F.col("length") - F.col("back") + 1).alias("seq"))


def changed_files(pairs: DataFrame, trees: DataFrame) -> DataFrame:
    """(commit_sha, path, blob_sha) of the record files that differ between two root
    directories, ``old`` and ``new`` of ``pairs`` (commit_sha, old, new); an absent file
    has no ``blob_sha``. A null directory is an empty one."""
    open_dirs = pairs.select("commit_sha", F.lit("").alias("folder"), "old", "new")
    files = None
    for depth in range(1, RECORD_DEPTH + 1):
        # A directory that stayed the same has the same name and isn't opened.
        differing = open_dirs.filter(~F.col("old").eqNullSafe(F.col("new")))
        sides = differing.select("commit_sha", "folder", F.explode(F.array(
            F.struct(F.lit(False).alias("is_new"), F.col("old").alias("tree_sha")),
            F.struct(F.lit(True).alias("is_new"), F.col("new").alias("tree_sha")))).alias("side"))
        entries = (sides.select("commit_sha", "folder", "side.is_new", "side.tree_sha").filter("tree_sha is not null")
                   .join(trees, "tree_sha"))

        def entry(is_new: bool, kind: str):
            here = (F.col("is_new") == F.lit(is_new)) & (F.col("kind") == kind)
            return F.max(F.when(here, F.col("object_sha")))

        both = checkpointed(entries.groupBy("commit_sha", F.concat("folder", "name").alias("path")).agg(
            entry(False, "blob").alias("old_blob"), entry(True, "blob").alias("blob_sha"),
            entry(False, "tree").alias("old"), entry(True, "tree").alias("new")))
        changed = both.filter(~F.col("old_blob").eqNullSafe(F.col("blob_sha")) & is_record_path(F.col("path")))
        changed = changed.select("commit_sha", "path", "blob_sha")
        files = changed if files is None else files.unionByName(changed)
        open_dirs = both.select("commit_sha", F.concat("path", F.lit("/")).alias("folder"), "old", "new")
    return files


def repository_revisions(commits: DataFrame, trees: DataFrame, blobs: DataFrame, branches: DataFrame) -> DataFrame:
    """The revision log of every branch: (branch, seq, commit_sha, commit_ts, path, content).

    One row per commit on the branch's chain and record file that it adds, changes or
    deletes against its first parent; ``content`` is NULL for a deleted file. What other
    parents bring appears with the merge. A moved file is a deletion and an addition.
    """
    chains = checkpointed(first_parent_chains(commits, branches))
    on_chain = commits.join(chains.select("commit_sha").distinct(), "commit_sha", "left_semi")
    parents = commits.select(F.col("commit_sha").alias("parent"), F.col("tree_sha").alias("old"))
    pairs = (on_chain.withColumn("parent", F.get("parents", F.lit(0))).join(parents, "parent", "left")
             .select("commit_sha", "old", F.col("tree_sha").alias("new")))
    files = changed_files(pairs, trees)
    times = commits.select("commit_sha", F.to_timestamp("committed_at").alias("commit_ts"))
    return (files.join(times, "commit_sha").join(chains, "commit_sha").join(blobs, "blob_sha", "left")
            .select("branch", "seq", "commit_sha", "commit_ts", "path", "content"))

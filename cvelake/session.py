"""Session settings and the shared work folder.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``. The library only reads that setting; whoever builds
the session decides where it points.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the library's results depend on: UTC rendering of commit times and
# adaptive execution for skewed joins and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cvelake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none, because a machine-local fallback would
    not be visible to other executors on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the checkpoint folder with the context so ``DataFrame.checkpoint`` works."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/cvelake/{name}-{uuid.uuid4().hex}"


def spread_for_parsing(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``df`` dealt over as many partitions as the setting ``cvelake.parsePartitions``
    says, by ``keys`` (default: every column); unchanged where it isn't set.

    Parsing documents costs far more than moving them. A table stored as a few large
    row groups is scanned by as few tasks, so there the setting pays; a large table
    has splits enough. Streams are returned unchanged.
    """
    parts = df.sparkSession.conf.get("cvelake.parsePartitions", None)
    if df.isStreaming or not parts:
        return df
    return df.repartition(int(parts), *[F.col(c) for c in (keys or df.columns)])

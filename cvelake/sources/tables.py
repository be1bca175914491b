"""Reading stored tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.functions.paths import is_record_path
from cvelake.operators.merge import evolve_table
from cvelake.schemas import RECORD_TABLE, STORED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root`` (``<root>/<name>.parquet``), read
    with its declared schema. The record table is read as written and then
    upgraded to the current schema."""
    path = table_path(root, name)
    schema = STORED.get(name)
    if name in ("cve_store", "cve"):
        return evolve_table(spark.read.parquet(path), RECORD_TABLE)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def scan_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions of record-shaped paths, one row per (seq, path); deletions stay."""
    return revisions.filter(is_record_path(F.col("path"))).dropDuplicates(["seq", "path"])


def scan_record_tree(files: DataFrame) -> DataFrame:
    """The record files of a tree (path, content), every other file ignored."""
    return files.filter(is_record_path(F.col("path"))).select("path", "content")

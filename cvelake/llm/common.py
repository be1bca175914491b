"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.session import new_work_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps then start from files every executor can read, so a lost
    executor costs no recomputation of the steps before.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same_document(docs: DataFrame, found: DataFrame) -> Column:
    """Join condition of ``docs`` (doc_id, text) with ``found`` (_id, _content).

    A document is known by its id and a hash of its text, as ids may be null or
    repeated. Rows equal in both are the same document.
    """
    return docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_content"])

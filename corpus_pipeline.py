"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, with
the columns of the ``documents`` table; the last one returns their token ids. Stages are
joined by Parquet files in the shared work folder.

A null text counts as empty, and the first stage drops it. Documents that only repeat
earlier ones lose their text, and of those without text one stays, as of any group of near
duplicates. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.llm.common import corpus_table, stored
from cvelake.llm.decontaminate import drop_contaminated
from cvelake.llm.line_dedup import remove_repeated_passages
from cvelake.llm.pieces import read_model
from cvelake.llm.quality import keep_good_documents
from cvelake.llm.segment import encode_documents
from cvelake.llm.simhash import keep_one_of_each


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like prose of some language of the corpus."""
    return keep_good_documents(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each without the passages that earlier ones have."""
    cleaned = remove_repeated_passages(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return drop_contaminated(docs, corpus_table(spark, tables_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The ids that the tokeniser gives each document, and its best segmentations for
    training on varied ones."""
    return encode_documents(docs, read_model())


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_repeated_passages),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` table."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

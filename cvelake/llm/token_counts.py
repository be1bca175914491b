"""Counting the tokens of texts without moving their words.

The lengths of the most frequent chunks of text are looked up in a small table that
every task holds. The library encodes the others, and each worker keeps what it has
encoded. Neither texts nor chunks are shuffled; only each task's most frequent chunks
are, to make the table.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.llm.common import corpus_table
from cvelake.llm.pieces import CACHE_SIZE, RecentlyUsed, chunk_keys, load_processor, read_model

TOKEN_LIMIT = 4096
TABLE_SIZE = 50_000
# A task proposes the chunks that make up at least this share of its own, so at most
# the inverse in number.
MIN_SHARE = 1 / 20_000

_worker: dict = {}  # the processor and lengths found earlier, kept between tasks


def _encoder(model: bytes) -> tuple:
    if _worker.get("model") != model:
        _worker.update(model=model, processor=load_processor(model), lengths=RecentlyUsed())
    return _worker["processor"], _worker["lengths"]


def chunk_lengths(keys: list[str], processor) -> list[int]:
    """Tokens of each chunk. A chunk that starts with a line end is encoded with a
    space in front that isn't there; a space alone is one token."""
    return [len(ids) - (k[:1] == "\n") if k else 1 for k, ids in zip(keys, processor.encode(keys, num_threads=1))]


def count_tokens(text: str | None, frequent: dict[str, int], model: bytes) -> int:
    """Tokens of ``text``, looked up first in ``frequent``, then among earlier misses."""
    keys = chunk_keys(text or "")
    lengths = list(map(frequent.get, keys))
    if None not in lengths:
        return sum(lengths)
    missed = [k for k, n in zip(keys, lengths) if n is None]
    processor, known = _encoder(model)
    found = {k: known.get(k) for k in set(missed)}
    new = [k for k, n in found.items() if n is None]
    for k, n in zip(new, chunk_lengths(new, processor) if new else []):
        found[k] = n
        known.put(k, n)
    return sum(n for n in lengths if n is not None) + sum(map(found.__getitem__, missed))


def frequent_chunks(texts: DataFrame, size: int = TABLE_SIZE) -> list[str]:
    """The ``size`` most frequent chunks of the column ``text``, roughly: each task
    leaves out those below MIN_SHARE. The choice only matters for speed."""
    def proposed(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(chunk_keys(text or ""))
            if len(counts) > 2 * CACHE_SIZE:  # forget the rare ones, to bound memory
                counts = Counter(dict(counts.most_common(CACHE_SIZE // 2)))
        least = max(counts.total() * MIN_SHARE, 2)
        chosen = [(k, n) for k, n in counts.items() if n >= least and len(k) <= 32]
        yield pd.DataFrame(chosen, columns=["chunk", "n"]).astype({"chunk": str, "n": int})

    rows = (texts.select("text").mapInPandas(proposed, "chunk string, n long")
            .groupBy("chunk").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "chunk").limit(size).select("chunk").collect())
    return [r["chunk"] for r in rows]


def token_counts(texts: DataFrame, model: bytes) -> Column:
    """A column with the number of tokens of the column ``text`` of ``texts``, as the
    library gives them, without special tokens. Null counts as empty."""
    keys = frequent_chunks(texts)
    context = texts.sparkSession.sparkContext
    table = context.broadcast((dict(zip(keys, chunk_lengths(keys, load_processor(model)))) if keys else {}, model))

    @F.pandas_udf("long")
    def counted(column: pd.Series) -> pd.Series:
        frequent, proto = table.value
        return pd.Series([count_tokens(t, frequent, proto) for t in column], dtype="int64")

    return counted("text")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds TOKEN_LIMIT tokens."""
    docs = corpus_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        token_counts(docs, read_model()).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))

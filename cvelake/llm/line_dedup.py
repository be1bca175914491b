"""Removing passages that repeat earlier ones, line by line.

A passage is a run of whole lines with at least ``MIN_WORDS`` words. A window over
the line hashes covers the shortest such run that ends at each line, and the window's
smallest hash is selected. Equal windows select equal lines, so documents that share a
passage are sure to share a fingerprint: the selected line together with a hash of its
window. (The line alone wouldn't do: its first occurrence may stand in other company.)
Each fingerprint is matched with its first occurrence in the corpus, the match is
extended over the equal lines before and after it, and the later run is deleted.
Lines without words are passed over throughout; those inside a run go with it.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.llm.common import corpus_table, fresh_name, same_document, stored

MIN_WORDS = 50


def line_keys(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each line that has words, and number of words of every line. Case and
    white space don't count."""
    lines = [x.split() for x in (text or "").lower().encode().split(b"\n")]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(w)) for w in lines if w], np.uint64)
    return hashes.view(np.int64), np.fromiter(map(len, lines), np.int32, len(lines))


def select_minima(hashes: np.ndarray, words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """(position, fingerprint) of the smallest line hash (of equal ones the last) in
    the shortest run of at least ``min_words`` words that ends at each line. Every line
    given has words. Of equal positions and fingerprints one is returned."""
    values, ends = hashes.tolist(), np.cumsum(words)
    # The run that ends at line i starts at the last line with min_words up to i.
    starts = np.searchsorted(ends - words, ends - min_words, side="right") - 1
    # Prefix sums of hashes times powers of an odd number; their differences, scaled
    # to a common power, hash any run of lines at once. All modulo 2 ** 64.
    odd = np.uint64(0x9E3779B97F4A7C15)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(hashes), odd)]), dtype=np.uint64)
    inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(hashes), np.uint64(pow(int(odd), -1, 1 << 64)))]),
                         dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes.view(np.uint64) * powers[:-1], dtype=np.uint64)])
    runs = ((sums[1:] - sums[starts]) * inverse[starts]).view(np.int64).tolist()
    smallest, chosen = deque(), {}
    for i, start in enumerate(starts.tolist()):
        while smallest and values[smallest[-1]] >= values[i]:
            smallest.pop()
        smallest.append(i)
        if start < 0:
            continue
        while smallest[0] < start:
            smallest.popleft()
        chosen[smallest[0], runs[i]] = None
    return list(chosen)


def extend(own: np.ndarray, other: np.ndarray, at: int, other_at: int) -> tuple[int, int]:
    """Range [start, end) in ``own`` of the run of lines around ``at`` that equals the
    run around ``other_at`` in ``other``."""
    back = min(at, other_at)
    differs = np.flatnonzero(own[at - back:at][::-1] != other[other_at - back:other_at][::-1])
    start = at - (int(differs[0]) if len(differs) else back)
    ahead = min(len(own) - at, len(other) - other_at)
    differs = np.flatnonzero(own[at:at + ahead] != other[other_at:other_at + ahead])
    return start, at + (int(differs[0]) if len(differs) else ahead)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(_id, _content, runs): for each document with passages that occur earlier, the
    ranges [start, end) of their lines. Documents are in the order of their doc_id
    (null last), then of a hash of their text."""
    @F.pandas_udf("hashes array<long>, words array<int>, at array<int>, prints array<long>")
    def analysed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            hashes, words = line_keys(t)
            chosen = np.array(select_minima(hashes, words[words > 0], min_words), np.int64).reshape(-1, 2)
            rows.append((hashes, words, chosen[:, 0], chosen[:, 1]))
        return pd.DataFrame(rows, columns=["hashes", "words", "at", "prints"])

    doc = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"),
                   F.xxhash64("text").alias("content"))
    lines = stored(docs.select(doc.alias("doc"), analysed("text").alias("a")).select("doc", "a.*")
                   .filter(F.size("at") > 0), "lines")
    prints = (lines.select("doc", F.explode(F.arrays_zip("at", "prints")).alias("p"))
              .select("doc", F.col("p.at").alias("at"), F.col("p.prints").alias("hash")))
    firsts = prints.groupBy("hash").agg(F.min(F.struct("doc", "at")).alias("first"))
    matches = (prints.join(firsts, "hash").filter(F.struct("doc", "at") != F.col("first"))
               .select("doc", F.col("first.doc").alias("source"),
                       F.struct("at", F.col("first.at").alias("source_at")).alias("match"))
               .groupBy("doc", "source").agg(F.collect_set("match").alias("matches")))
    sources = lines.select(F.col("doc").alias("source"), F.col("hashes").alias("source_hashes"))

    @F.pandas_udf("array<struct<start: int, end: int>>")
    def passages(own: pd.Series, words: pd.Series, other: pd.Series, matches: pd.Series) -> pd.Series:
        found = []
        for h, w, o, pairs in zip(own, words, other, matches):
            # Matches count the lines that have words, as copies may differ in empty lines.
            lines = np.flatnonzero(w)
            runs, reached = [], {}
            for m in sorted(pairs, key=lambda m: m["at"]):
                at, source_at = m["at"], m["source_at"]
                if at < reached.get(at - source_at, 0):
                    continue  # lies in the run of an earlier match
                # In one document the two runs may overlap, as when a line repeats many
                # times. Every line of the later run still has an equal one before it.
                start, end = extend(h, o, at, source_at)
                reached[at - source_at] = end
                if w[lines[start:end]].sum() >= min_words:
                    runs.append({"start": int(lines[start]), "end": int(lines[end - 1]) + 1})
            found.append(runs)
        return pd.Series(found, dtype=object)

    extended = (matches.join(lines.select("doc", "hashes", "words"), "doc").join(sources, "source")
                .select("doc", passages("hashes", "words", "source_hashes", "matches").alias("runs"))
                .filter(F.size("runs") > 0))
    return (extended.groupBy("doc").agg(F.flatten(F.collect_set("runs")).alias("runs"))
            .select(F.col("doc.id").alias("_id"), F.col("doc.content").alias("_content"), "runs"))


def without_lines(text: Column, runs: Column) -> Column:
    """``text`` without the lines in the ranges ``runs``; unchanged if that is null."""
    lines = F.filter(F.split(text, "\n", -1),
                     lambda line, i: ~F.exists(runs, lambda r: (i >= r["start"]) & (i < r["end"])))
    return F.when(runs.isNull(), text).otherwise(F.array_join(lines, "\n"))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, count: str | None = None) -> DataFrame:
    """``docs`` with the lines of repeated passages deleted from ``text``.

    All rows and columns stay. A document that only repeats earlier ones ends up
    empty. ``count`` names a column to add, with the number of lines deleted.
    Rows with equal id and text are one document and keep the same lines.
    """
    found = stored(repeated_runs(docs, min_words), "passages")
    runs = fresh_name(docs, "runs")
    # A merge join at every size: the passages grow with the corpus and are never broadcast.
    passages = found.withColumnRenamed("runs", runs).hint("merge")
    joined = docs.join(passages, same_document(docs, found), "left").drop(found["_id"], found["_content"])
    text = without_lines(F.col("text"), F.col(runs))
    columns = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns]
    if count:
        left = F.size(F.split("text", "\n", -1)) - F.size(F.filter(
            F.sequence(F.lit(0), F.size(F.split("text", "\n", -1)) - 1),
            lambda i: ~F.exists(F.col(runs), lambda r: (i >= r["start"]) & (i < r["end"]))))
        columns.append(F.when(F.col(runs).isNull(), 0).otherwise(left).cast("long").alias(count))
    return joined.select(*columns)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without repeated passages, and the number of lines deleted."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, count="n_removed_lines")

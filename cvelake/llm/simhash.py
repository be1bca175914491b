"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked if theirs differ in few bits,
and a component holds all documents that links connect. Links are found by a
generalised pigeonhole: the bits are split into partitions, each with its own
threshold. If the thresholds plus one add up to the maximum distance plus one, any
linked pair agrees, within the threshold, on at least one partition.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.llm.common import corpus_table, fresh_name, same_document, stored
from cvelake.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PARTITIONS = (2, 3, 4)  # numbers of partitions to choose from
BLOCK = 2048  # members of a bucket compared with each other at a time


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: each bit is 1 if set in over half the shingle hashes.

    Only A-Z are lower-cased. A text with fewer words than a shingle is one shingle
    itself; one without words has the fingerprint zero.
    """
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # 4 MB of single bits at a time
        part = hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how often both are 1."""
    def sums(batches):
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch["fp"].to_numpy(np.int64)).astype(np.float64)
            n, both = n + len(bits), both + bits.T @ bits
        if n:
            yield pd.DataFrame({"bit": range(BITS), "n": n, "both": both.tolist()})

    rows = (prints.mapInPandas(sums, "bit int, n long, both array<double>")
            .select("bit", "n", F.posexplode("both").alias("other", "both"))
            .groupBy("bit", "other").agg(F.sum("n").alias("n"), F.sum("both").alias("both")).collect())
    both = np.zeros((BITS, BITS))
    for r in rows:  # one row per pair of bits
        both[r["bit"], r["other"]] = r["both"]
    return (rows[0]["n"] if rows else 0), both


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)


def correlations(n: int, both: np.ndarray) -> np.ndarray:
    """How strongly each pair of bits goes together, from 0 to 1."""
    mean = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.clip(mean * (1 - mean), 1e-9, None))
    related = np.abs((both / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(related, 1)
    return related


def group_bits(n: int, both: np.ndarray, partitions: int) -> list[list[int]]:
    """Bit positions in equal partitions, correlated bits together, so that the
    partitions are as independent of each other as they can be."""
    mean, related = np.diag(both) / max(n, 1), correlations(n, both)
    free, groups = set(range(BITS)), []
    for left in range(partitions, 0, -1):
        size = len(free) // left
        group = [min(free, key=lambda b: (abs(mean[b] - 0.5), b))]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allocate_thresholds(n: int, both: np.ndarray, groups: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """The least estimated work, and the threshold of each partition that it takes (-1: not probed).

    A partition with threshold t is probed once for each choice of t of its bits,
    leaving those out. The estimate counts these probes and the candidate pairs that
    agree by chance. Bits that go together rule out fewer pairs, so they count as the number
    of independent bits that vary as much. Dynamic programming over the partitions spends
    max_bits + 1 in all.
    """
    mean, related = np.diag(both) / max(n, 1), correlations(n, both)
    agree = mean ** 2 + (1 - mean) ** 2

    def work(group: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        probes = float(np.prod([(len(group) - i) / (i + 1) for i in range(threshold)]))
        independent = len(group) / (related[np.ix_(group, group)] ** 2).sum()
        chance = np.exp(np.log(agree[group]).mean() * (len(group) - threshold) * independent)
        return probes * (n + n * n / 2 * chance)

    best = {0: (0.0, [])}
    for group in groups:
        step: dict = {}
        for (spent, (cost, chosen)), t in product(best.items(), range(-1, min(max_bits, len(group)) + 1)):
            option = (cost + work(group, t), [*chosen, t])
            if spent + t + 1 <= max_bits + 1 and option < step.get(spent + t + 1, (float("inf"),)):
                step[spent + t + 1] = option
        best = step
    return best[max_bits + 1]


def plan_probes(n: int, both: np.ndarray, max_bits: int) -> tuple[list[list[int]], list[int]]:
    """Partitions of the bits and their thresholds, in the number that takes the least work.

    Few fingerprints are found fastest by many short partitions that must agree exactly; the
    more there are, the more bits have to agree to keep chance candidates few.
    """
    options = []
    for partitions in PARTITIONS:
        groups = group_bits(n, both, partitions)
        options.append((*allocate_thresholds(n, both, groups, max_bits), groups))
    _, thresholds, groups = min(options)
    return groups, thresholds


def _linked_in_bucket(members: np.ndarray, max_bits: int):
    """Pairs of fingerprints within max_bits of each other, enough to connect all
    that such pairs connect: each member is linked to the first one near it and to
    every earlier member that this doesn't reach."""
    parent = np.arange(len(members))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a in range(0, len(members), BLOCK):
        for b in range(0, a + 1, BLOCK):
            apart = np.bitwise_count(members[a:a + BLOCK, None] ^ members[None, b:b + BLOCK])
            for i, j in zip(*np.nonzero(apart <= max_bits)):
                x, y = root(a + i), root(b + j)
                if x != y:
                    parent[max(x, y)] = min(x, y)
                    yield members[a + i], members[b + j]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that differ in ``max_bits``
    bits or fewer. Pairs that other links connect may be left out."""
    n, both = bit_statistics(prints)
    groups, thresholds = plan_probes(n, both, max_bits)
    masks = []
    for group, t in zip(groups, thresholds):
        if t >= 0:
            whole = sum(1 << (BITS - 1 - b) for b in group)
            masks += [whole & ~sum(1 << (BITS - 1 - b) for b in out) for out in combinations(group, t)]
    masks_array = np.array(masks, np.uint64).view(np.int64)

    # A probe is the fingerprint's bits under one mask. Probes of different masks may
    # fall in one bucket; each candidate pair is verified, so that costs time only.
    probes = prints.select("fp", F.explode(F.array(*[F.lit(int(m)) for m in masks_array])).alias("mask"))
    probes = probes.select("fp", F.xxhash64("mask", F.col("fp").bitwiseAND(F.col("mask"))).alias("bucket"))

    def verify(batches):
        parts = [(b["bucket"].to_numpy(), b["fp"].to_numpy()) for b in batches]
        if not parts:
            return
        bucket, fp = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(bucket, kind="stable")
        bucket, fp = bucket[order], fp[order].view(np.uint64)
        edges = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1, append=bucket[-1] + 1))
        sizes = np.diff(edges)
        pairs = [p for s, k in zip(edges[:-1][sizes > 1], sizes[sizes > 1])
                 for p in _linked_in_bucket(fp[s:s + k], max_bits)]
        if pairs:
            yield pd.DataFrame(np.array(pairs, np.uint64).view(np.int64), columns=["a", "b"])

    return probes.repartition("bucket").mapInPandas(verify, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, content, fp, root, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id among all documents that links connect
    with this one, itself included; nulls don't count. ``root`` is the component's
    smallest fingerprint and ``content`` a hash of the text. Equal texts have equal
    fingerprints, so copies take part as one fingerprint.
    """
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("content"),
                                fingerprint(F.col("text"), words).alias("fp")), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(stored(near_links(distinct.select("fp"), max_bits), "links"))
    linked = distinct.join(components.withColumnRenamed("node", "fp"), "fp")
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_linked = linked.select("fp", "component").join(first, "component")
    of_all = distinct.join(of_linked, "fp", "left").select(
        "fp", F.coalesce("component", "fp").alias("root"),
        F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"))
    return prints.join(of_all, "fp").select("doc_id", "content", "fp", "root", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the document
    with the smallest doc_id stays, with all its columns. A null doc_id comes last."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("_id"),
                           F.col("content").alias("_content")))
    stays = near_duplicates(docs).groupBy("root").agg(first.alias("first")).select("first._id", "first._content")
    name = fresh_name(docs, "text_hash")
    kept = docs.join(stays, same_document(docs, stays)).withColumn(name, stays["_content"])
    return kept.drop(stays["_id"], stays["_content"]).dropDuplicates(["doc_id", name]).drop(name)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    found = near_duplicates(corpus_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")

"""Short digests of whole texts that show how alike two texts are.

Triplets of bytes are hashed into buckets and counted. The digest holds the text's length
and, for every bucket, the quarter that its count falls in among all buckets of the text.
Two texts that share much have many buckets in the same quarters, whatever their order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 1024
# A triplet's bytes lie apart, so that it tells more about a text than about its language.
OFFSETS = (0, 3, 7)
# Lengths are kept as eighths of a doubling, in one byte.
LENGTH_STEPS = 8
# A difference of one doubling in length takes away this share of a doubling in likeness.
LENGTH_WEIGHT = 0.25

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_BATCH = 1_000_000  # bytes hashed at a time, which bounds the memory for very long texts


def bucket_counts(data: bytes) -> np.ndarray:
    """How often the triplets of ``data`` fall in each bucket. One starts at every byte;
    past the end stand zeros."""
    padded = np.frombuffer(data + bytes(OFFSETS[-1]), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _BATCH):
        size = min(_BATCH, len(data) - start)
        mixed = np.zeros(size, np.uint32)
        for offset, multiplier in zip(OFFSETS, _MULTIPLIERS):
            mixed ^= padded[start + offset:start + offset + size] * multiplier
        mixed = (mixed ^ (mixed >> np.uint32(15))) * _MULTIPLIERS[0]
        counts += np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    return counts


def digest(text: str | None) -> str:
    """The digest of a text in hex: a byte for its length, then two bits for each bucket.
    Equal texts have equal digests; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = bucket_counts(data)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    quarters = np.searchsorted(quartiles, counts).astype(np.uint8).reshape(-1, 4)
    packed = (quarters << np.array([6, 4, 2, 0], np.uint8)).sum(axis=1).astype(np.uint8)
    length = min(round(LENGTH_STEPS * np.log2(len(data) + 1)), 255)
    return bytes([length]).hex() + packed.tobytes().hex()


def _unpacked(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    quarters = (raw[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3
    return raw[:, 0].astype(float), quarters.reshape(len(raw), -1).astype(np.int8)


def likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike the texts of two digests are, from 0 to 1 for equal digests.

    The difference of the quarters, summed over the buckets, is divided by what it would
    be on average if one text's buckets were shuffled: unrelated texts come near 0,
    whatever their lengths.
    """
    (long_a, quarters_a), (long_b, quarters_b) = _unpacked(a), _unpacked(b)
    difference = np.abs(quarters_a - quarters_b).mean(axis=1)
    shares_a, shares_b = (np.stack([(q == k).mean(axis=1) for k in range(4)], axis=1) for q in (quarters_a, quarters_b))
    steps = np.abs(np.arange(4)[:, None] - np.arange(4))
    by_chance = np.einsum("ni,ij,nj->n", shares_a, steps, shares_b)
    alike = 1 - difference / np.where(by_chance > 0, by_chance, 1)
    return pd.Series(np.clip(alike, 0, 1) * 2 ** (-LENGTH_WEIGHT * np.abs(long_a - long_b) / LENGTH_STEPS))


def digests(text: Column) -> Column:
    """The digests of a column of texts."""
    return F.pandas_udf(lambda texts: pd.Series([digest(t) for t in texts], dtype=str), "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """The likeness of two columns of digests, which may not be null."""
    @F.pandas_udf("double")
    def compared(x: pd.Series, y: pd.Series) -> pd.Series:
        return likenesses(x, y) if len(x) else pd.Series(dtype=float)

    return compared(a, b)

"""Digests of texts: equal for equal texts, near for edited ones, far for others."""

import random
from collections import Counter

import numpy as np
import pandas as pd

from cvelake.llm import digests as D


def made_up_text(seed, words=400):
    """Words made up for the test."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(2, 9))) for _ in range(words))


def alike(a, b):
    return D.likenesses(pd.Series([D.digest(a)]), pd.Series([D.digest(b)]))[0]


def test_counts_equal_a_plain_count():
    data = made_up_text(0).encode() + "ü€𝄞".encode()
    padded = data + bytes(7)

    def bucket(i):
        x = 0
        for offset, m in zip((0, 3, 7), (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)):
            x ^= padded[i + offset] * m % 2**32
        return ((x ^ (x >> 15)) * 0x9E3779B1 % 2**32) >> 22

    plain = Counter(map(bucket, range(len(data))))
    assert D.bucket_counts(data).tolist() == [plain[b] for b in range(D.BUCKETS)]


def test_long_texts_are_counted_whole(monkeypatch):
    data = made_up_text(1, 3000).encode()
    whole = D.bucket_counts(data)
    monkeypatch.setattr(D, "_BATCH", 1000)
    assert np.array_equal(whole, D.bucket_counts(data))
    assert whole.sum() == len(data)


def test_likeness_falls_with_the_share_that_is_new():
    a, b = made_up_text(2), made_up_text(3)
    half = len(a) // 2
    scores = [alike(a, a), alike(a, a[:-40] + b[:40]), alike(a, a[:half] + b[:half]), alike(a, b)]
    assert scores[0] == 1 and scores == sorted(scores, reverse=True)
    assert scores[1] > 0.8 and 0.3 < scores[2] < 0.8 and scores[3] < 0.2


def test_odd_texts(spark):
    texts = [None, "", "a", "b", " ", "x" * 50_000, "a\x00b", "日本語のテキスト", "日本語のテキスト"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "fingerprint int, text string")
    got = [r["d"] for r in rows.orderBy("fingerprint").select(D.digests("text").alias("d")).collect()]
    assert got == [D.digest(t) for t in texts]
    assert got[0] == got[1] and got[7] == got[8] and len(set(got)) == 7
    assert {len(g) for g in got} == {2 + D.BUCKETS // 2}
    pairs = spark.createDataFrame([(a, b) for a in got for b in got], "a string, b string")
    scores = [(r["a"] == r["b"], r["s"]) for r in pairs.select("a", "b", D.likeness("a", "b").alias("s")).collect()]
    assert all(0 <= s <= 1 and (s == 1) == same for same, s in scores)
    assert rows.limit(0).select(D.likeness(D.digests("text"), D.digests("text"))).count() == 0

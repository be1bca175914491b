"""Near words and spelling variants against a comparison of all pairs."""

import random

from cvelake.llm import spelling as S


def edits(a, b):
    """Edit distance by the full matrix."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def made_up_words(n=300, seed=3):
    """Words made up for the test, many of them near each other."""
    r = random.Random(seed)
    words = {"a", "b", "ab", "aaaaaaaa", "aaaaaaa", "aaaaaaaaa", "ééééééé", "éééééé", "zoë", "zoé"}
    while len(words) < n:
        word = "".join(r.choices("abé", k=r.randint(1, 9)))
        at = r.randrange(len(word) + 1)
        words |= {word, word[:at] + r.choice("abé") + word[at:]}
    return {w: r.choice([5, 5, 6, 30, 200, 4000]) for w in sorted(words)}


def test_search_of_a_sorted_list():
    words = sorted(made_up_words())
    listed = S.SortedWords(words)
    for query in [*words[::7], "", "abc", "zzzz"]:
        assert [words[i] for i in listed.one_edit_from(query)] == [w for w in words if edits(w, query) == 1]


def expected(counts):
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if edits(v, w) == 1]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        out[w] = (best if best and counts[best] >= 5 * n else None, n, len(near))
    return out


def test_variants_equal_all_pairs(spark):
    counts = made_up_words()
    want = expected(counts)
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    for group_size in (5000, 20, 1):  # the small ones have groups divided
        got = {r["word"]: r for r in S.spelling_variants(frame, group_size).collect()}
        assert {w: (r["form"], r["n"], r["n_near"]) for w, r in got.items()} == want
        for w, r in got.items():
            root = w
            while want[root][0]:
                root = want[root][0]
            assert r["root"] == root and r["form_n"] == counts.get(r["form"])


def test_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(S, "HELD_WORDS", 3)
    rows = [("Straße STRASSE strasse123strasse", 1), (None, 2), ("", 3), ("ÉCOLES écoles x×y÷zzz", 4)]
    docs = spark.createDataFrame(rows, "text string, word int")
    got = {r["word"]: r["n"] for r in S.vocabulary(docs, 6, 1).collect()}
    assert got == {"straße": 1, "strasse": 3, "Écoles": 1, "écoles": 1, "x×y÷zzz": 1}
    assert S.vocabulary(docs, 6, 2).count() == 1
    assert S.spelling_variants(S.vocabulary(docs.limit(0))).count() == 0

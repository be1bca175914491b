"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter tells them apart. Near words
have either their first or their last half in common, so each word goes to the group of its
first half and to that of its last one. A group's words, without the common half, are
sorted and searched once for each of them: the rows of the edit matrix are kept for as many
letters as the next word shares with the last one, and all words that begin with letters
already more than one edit off are passed over. A group with very many words is divided
by halves of what is left, until it is small enough or no more than a letter apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelake.llm.common import stored

MIN_LETTERS = 6
MIN_COUNT = 5
# A word is a variant of a near one that occurs at least this many times as often.
TIMES_AS_OFTEN = 5
GROUP_SIZE = 5_000  # words searched at once; larger groups are divided
HELD_WORDS = 200_000  # distinct words counted in a task before it passes them on

LETTERS = re.compile("[a-zÀ-ÿ]+")
FAR = 9  # any cost above one edit


def lower_ascii(text: str) -> str:
    """``text`` with A to Z in lower case and everything else as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def vocabulary(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the words of the column ``text``, runs of Latin letters with A to Z in
    lower case, and how often each occurs in all texts. Null texts have none."""
    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(LETTERS.findall(lower_ascii(text or "")))
                if len(counts) > HELD_WORDS:
                    yield as_rows(counts)
                    counts.clear()
        yield as_rows(counts)

    def as_rows(counts: Counter) -> pd.DataFrame:
        kept = [(w, n) for w, n in counts.items() if len(w) >= min_letters]
        return pd.DataFrame(kept, columns=["word", "n"]).astype({"word": str, "n": "int64"})

    return (docs.select("text").mapInPandas(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


class SortedWords:
    """A sorted list of distinct words, searched for those one edit away from another."""

    def __init__(self, words: list[str]):
        self.words = words
        # Letters that each word shares with the one before it.
        self.shared = [0] * len(words)
        for i in range(1, len(words)):
            self.shared[i] = common_start(words[i - 1], words[i])
        # For each word the next one that shares fewer letters with its predecessor.
        self.fewer = [len(words)] * len(words)
        waiting: list[int] = []
        for i, n in enumerate(self.shared):
            while waiting and n < self.shared[waiting[-1]]:
                self.fewer[waiting.pop()] = i
            waiting.append(i)

    def one_edit_from(self, query: str) -> Iterator[int]:
        """Places of the words that differ from ``query`` by one edit.

        After d letters of a word, a row holds the edits to the first d - 1, d and d + 1
        letters of the query; others are more than one edit away.
        """
        padded = "\0" + query + "\0\0"
        rows = [(FAR, 0, 1)]
        at = 0
        while at < len(self.words):
            word = self.words[at]
            del rows[self.shared[at] + 1:]
            for depth in range(len(rows) - 1, len(word)):
                low, middle, high = rows[-1]
                letter = word[depth]
                a = min(low + (padded[depth:depth + 1] != letter), middle + 1)
                b = min(middle + (padded[depth + 1:depth + 2] != letter), high + 1, a + 1)
                c = min(high + (padded[depth + 2:depth + 3] != letter), b + 1)
                if a > 1 and b > 1 and c > 1:
                    at += 1
                    while at < len(self.words) and self.shared[at] > depth:
                        at = self.fewer[at]
                    break
                rows.append((a, b, c))
            else:
                longer = len(query) - len(word) + 1
                if 0 <= longer <= 2 and rows[-1][longer] == 1:
                    yield at
                at += 1


def common_start(a: str, b: str) -> int:
    """Letters that two words have in common at the start."""
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def belongs(a: str, b: str, halves: str) -> bool:
    """Whether two near words are to be found in the group that was made by taking these
    halves, "<" for the first and ">" for the last. Of the groups that hold both, each
    division has one that they belong to: that of the first half if they share it."""
    size, same = min(len(a), len(b)), common_start(a, b)
    start = end = 0
    for taken in halves:
        half = (size - start - end) // 2
        shared = same >= start + half
        if shared != (taken == "<"):
            return False
        start, end = (start + half, end) if shared else (start, end + half)
    return True


def _near_in_groups(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words of each group; the rows come sorted by group and by what is left."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    found: list[tuple] = []
    for (size, halves, _), group in groupby(rows, key=lambda row: row[:3]):
        members = [row[3:] for row in group]
        if len(members) == 1:
            continue
        listed = SortedWords([left for left, _, _ in members])
        for left, word, n in members:
            if len(word) != size:
                continue  # it is found from the shorter word
            for at in listed.one_edit_from(left):
                _, other, other_n = members[at]
                if belongs(word, other, halves):
                    found.append((word, other, other_n))
                    if len(other) > size:
                        found.append((other, word, n))
        if len(found) > 10_000:
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])
            found = []
    yield pd.DataFrame(found, columns=["word", "near", "near_n"]).astype({"word": str, "near": str, "near_n": "int64"})


GROUP = ["size", "halves", "common"]


def _divided(groups: DataFrame) -> DataFrame:
    """Each row of ``groups`` in two smaller groups, by the halves of what is left."""
    half = F.floor((F.col("size") - F.col("first") - F.col("last")) / 2).cast("int")
    parts = F.array(F.struct(F.lit("<").alias("taken"), (F.col("first") + half).alias("first"), F.col("last").alias("last")),
                    F.struct(F.lit(">").alias("taken"), F.col("first").alias("first"), (F.col("last") + half).alias("last")))
    # Half of one letter is none: both parts would be the same group.
    parts = F.when(half > 0, parts).otherwise(F.slice(parts, 1, 1))
    rows = groups.select("word", "n", "size", "halves", F.explode(parts).alias("part"))
    first, last, length = F.col("part.first"), F.col("part.last"), F.length("word")
    common = F.concat(F.substring("word", F.lit(1), first), F.lit("\n"), F.substring("word", length - last + 1, last))
    return rows.select("size", F.concat("halves", "part.taken").alias("halves"), common.alias("common"),
                       F.substring("word", first + 1, length - first - last).alias("left"), "word", "n",
                       first.alias("first"), last.alias("last"))


def near_words(words: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """(word, near, near_n): every two words of ``words`` (word, n) that are one edit apart,
    in both directions. ``words`` may not repeat a word."""
    # A word meets those of its own length and those one letter shorter or longer; size is
    # the length of the shorter of the two.
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    groups = _divided(words.filter(F.length("word") > 0).select(
        "word", "n", sizes, F.lit("").alias("halves"), F.lit(0).alias("first"), F.lit(0).alias("last")))
    small = None
    while True:
        divisible = groups.filter(F.col("size") - F.col("first") - F.col("last") > 1)
        many = divisible.groupBy(*GROUP).count().filter(F.col("count") > group_size)
        many = stored(many.select(*GROUP), "large-word-groups")
        if many.isEmpty():
            small = groups if small is None else small.unionByName(groups)
            break
        done = groups.join(many, GROUP, "left_anti").select(*groups.columns)
        small = done if small is None else small.unionByName(done)
        groups = stored(_divided(groups.join(many, GROUP, "left_semi")), "word-groups")
    return (small.select(*GROUP, "left", "word", "n").repartition(*GROUP).sortWithinPartitions(*GROUP, "left")
            .mapInPandas(_near_in_groups, "word string, near string, near_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of ``forms`` (word, form) ends up if forms are followed
    to the last one. Forms may not lead in a circle."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        # Each step doubles the number of forms followed.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = roots.join(onward, "root", "left")
        roots = stored(moved.select("word", F.coalesce("_next", "root").alias("root"),
                                    F.col("_next").isNotNull().alias("moved")), "word-roots")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(words: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """Each word of ``words`` (word, n) with the form it is a variant of.

    The form is the most frequent near word, the first in code-point order of equally
    frequent ones, if it occurs TIMES_AS_OFTEN as often as the word; else null. ``root`` is
    the last form of the form, and so on, or the word itself. ``n_near`` counts the near
    words. No words give no rows.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words, group_size).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = F.col("best.near_n") >= TIMES_AS_OFTEN * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, F.col("best.near_n")).alias("form_n")),
        "word-forms")
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

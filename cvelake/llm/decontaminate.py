"""Finding benchmark items in training text.

The benchmark is held in a BM25 inverted index whose postings are cut into blocks of
items, each with its greatest weight for a term (block-max WAND). Every text is cut
into overlapping passages, and every passage is a query: blocks whose summed maxima
stay below the threshold are skipped, the items of the others are scored exactly, and
all items above the threshold are then compared word by word. Items of a few words are
looked up as they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.llm.common import corpus_table, fresh_name

K1, B = 1.2, 0.75
BLOCK_ITEMS = 4
# Scores are shares of what the item scores on itself.
MIN_SCORE = 0.6
# Share of the words of the question, and of the answer, that stand in the passage as
# part of a run of RUN_WORDS equal words.
MIN_OVERLAP = 0.7
RUN_WORDS = 3
# Shorter items are looked up as exact sequences of words. A single word is no item.
MIN_ITEM_WORDS = 6
# An index is built for this much benchmark text at a time.
MAX_INDEX_CHARS = 32_000_000

# Every ASCII character that is no letter or digit separates words, and so do the
# punctuation marks of other scripts.
_SEPARATED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_marks = re.compile("[\u2010-\u2027\u3000-\u3004\u3008-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words, so each
# of their characters counts as a word.
_unspaced = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
                       "\uff66-\uff9f\U00020000-\U0003ffff]")


def _words(text: str) -> list[bytes]:
    if not text.isascii():
        text = _unspaced.sub(r" \g<0> ", _marks.sub(" ", text))
    return text.lower().encode().translate(_SEPARATED).split()


def split_item(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of an item's question and of its answer: what follows an answer mark, or
    else the last sentence. An item of one sentence has no answer."""
    text = text.lower().strip()
    marked = re.search(r"\n\s*(?:a|answer)\s*[:\uff1a]", text)
    if marked:
        return _words(text[:marked.start()]), _words(text[marked.end():])
    ends = [m.end() for m in re.finditer(r"[.!?](?=\s)|[\u3002\uff01\uff1f](?=.)", text)]
    question, answer = (text[:ends[-1]], text[ends[-1]:]) if ends else (text, "")
    return _words(question), _words(answer)


class ItemIndex:
    """Inverted index of benchmark items: term to items, and term to blocks of items."""

    def __init__(self, items: list[tuple[int | None, str]]):
        parts = [(i, *split_item(t)) for i, t in items]
        # Short items by their number of words, each with and without its answer mark.
        self.short: dict[int, dict[tuple, set]] = {}
        for (i, q, a), (_, text) in zip(parts, items):
            if len(q) + len(a) < MIN_ITEM_WORDS:
                for run in (tuple(q + a), tuple(_words(text))):
                    if len(run) > 1:
                        self.short.setdefault(len(run), {}).setdefault(run, set()).add(i)
        parts = sorted((p for p in parts if len(p[1]) + len(p[2]) >= MIN_ITEM_WORDS),
                       key=lambda p: (len(p[1]) + len(p[2]), p[1:], p[0] is None, p[0] or 0))
        self.ids = [p[0] for p in parts]
        self.parts = [(p[1], p[2]) for p in parts]
        counts = [Counter(q + a) for q, a in self.parts]
        self.lengths = np.array([c.total() for c in counts])
        in_items = Counter(t for c in counts for t in c)
        self.terms = {t: i for i, t in enumerate(in_items)}
        n, mean = len(parts), self.lengths.mean() if parts else 1
        postings = []
        for item, c in enumerate(counts):
            norm = K1 * (1 - B + B * self.lengths[item] / mean)
            weight = {t: np.log1p((n - in_items[t] + 0.5) / (in_items[t] + 0.5)) * f * (K1 + 1) / (f + norm)
                      for t, f in c.items()}
            own = sum(weight.values())
            postings += [(self.terms[t], item, w / own) for t, w in weight.items()]
        postings.sort()
        term, self.item, self.weight = (np.array(x) for x in zip(*postings)) if postings else (np.zeros(0, int),) * 3
        self.start = np.searchsorted(term, np.arange(len(self.terms) + 1))
        block = term * (n + 1) + self.item // BLOCK_ITEMS
        firsts = np.flatnonzero(np.diff(block, prepend=-1))
        self.block = self.item[firsts] // BLOCK_ITEMS
        self.block_max = np.maximum.reduceat(self.weight, firsts) if len(firsts) else self.weight
        self.block_start = np.searchsorted(term[firsts], np.arange(len(self.terms) + 1))


    @staticmethod
    def _gather(start: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all postings of ``terms``, and which of the terms each belongs to."""
        sizes = start[terms + 1] - start[terms]
        owner = np.repeat(np.arange(len(terms)), sizes)
        return np.arange(len(owner)) + np.repeat(start[terms] - np.cumsum(sizes) + sizes, sizes), owner

    def search(self, words: list[bytes], width: int) -> list[tuple[int, int, float]]:
        """(passage, item, score) of all items that reach MIN_SCORE in a passage.
        Passage k holds the words from k * width on, 2 * width of them."""
        ids = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(ids >= 0)
        if not len(at):
            return []
        # Each word lies in two passages; a passage counts a term once.
        passage = np.concatenate([at // width, np.maximum(at // width - 1, 0)])
        keys = np.unique(passage * len(self.terms) + np.tile(ids[at], 2))
        passage, term = np.divmod(keys, len(self.terms))
        n_blocks = len(self.ids) // BLOCK_ITEMS + 1
        place, owner = self._gather(self.block_start, term)
        bounds = np.bincount(passage[owner] * n_blocks + self.block[place], self.block_max[place])
        alive = bounds >= MIN_SCORE - 1e-9
        if not alive.any():
            return []
        left = np.isin(passage, np.unique(np.flatnonzero(alive) // n_blocks))
        passage, term = passage[left], term[left]
        place, owner = self._gather(self.start, term)
        kept = alive[passage[owner] * n_blocks + self.item[place] // BLOCK_ITEMS]
        place, owner = place[kept], owner[kept]
        scores = np.bincount(passage[owner] * len(self.ids) + self.item[place], self.weight[place])
        found = np.flatnonzero(scores >= MIN_SCORE - 1e-9)
        return [(*divmod(int(f), len(self.ids)), float(scores[f])) for f in found]

    def leaks(self, text: str | None) -> list[dict]:
        """Items whose question and answer both stand in the text, with their best scores."""
        words = _words((text or "").lower())
        exact = set()
        for size, known in self.short.items():
            for run in known.keys() & zip(*(words[k:] for k in range(size))):
                exact |= known[run]
        short = [{"item_id": i, "score": 1.0, "question_overlap": 1.0, "answer_overlap": 1.0} for i in exact]
        if not self.ids or not words:
            return short
        width, best = int(self.lengths.max()), {}
        for passage, item, score in self.search(words, width):
            near = words[passage * width:(passage + 2) * width]
            q, a = (overlap(part, near) for part in self.parts[item])
            if min(q, a) >= MIN_OVERLAP:
                best[item] = max(best.get(item, (0,)), (score, q, a))
        return short + [{"item_id": self.ids[i], "score": s, "question_overlap": q, "answer_overlap": a}
                        for i, (s, q, a) in sorted(best.items())]


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the words of ``part`` in runs of RUN_WORDS words that ``passage`` has too
    (1 for an empty part; a part shorter than a run is looked up whole)."""
    if not part:
        return 1.0
    size = min(RUN_WORDS, len(part))
    runs = set(zip(*(passage[i:] for i in range(size))))
    covered = {i + k for i in range(len(part) - size + 1) if tuple(part[i:i + size]) in runs for k in range(size)}
    return len(covered) / len(part)


LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


def leaks_in(text: Column, benchmark: DataFrame) -> Column:
    """An array column of the items of ``benchmark`` (item_id, text) found in ``text``.

    A benchmark above MAX_INDEX_CHARS is indexed in several parts, all of them
    searched, so that no index outgrows the memory of a task.
    """
    items = benchmark.select("item_id", "text").filter("text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // MAX_INDEX_CHARS + 1
    context = benchmark.sparkSession.sparkContext

    def search(part: int) -> Column:
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        index = context.broadcast(ItemIndex([(r["item_id"], r["text"]) for r in rows]))

        @F.pandas_udf(LEAKS)
        def found(texts: pd.Series) -> pd.Series:
            return pd.Series([index.value.leaks(t) for t in texts], dtype=object)

        return found(text)

    return reduce(F.concat, [search(part) for part in range(parts)])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap), one row for each
    document and benchmark item found in it. Null and empty texts hold none."""
    return (docs.select("doc_id", F.explode(leaks_in(F.col("text"), benchmark)).alias("leak"))
            .select("doc_id", "leak.*"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    name = fresh_name(docs, "leaks")
    return docs.withColumn(name, leaks_in(F.col("text"), benchmark)).filter(F.size(name) == 0).drop(name)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table."""
    return find_leaks(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))

"""Quality rules for running text, judged by distance from its language.

Every text is reduced to two histograms: its characters by class, and its words
over a short list of common function words. The references are the typical
histograms of each language, taken over the whole corpus. A text is rejected
when its Jensen-Shannon distance from the nearest reference, its own language's or
that of a common one, is too large, or
when it is too short or too repetitive to be judged at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.llm.common import corpus_table, fresh_name, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Largest distance from the nearest language reference: a fixed part, and a part for
# chance, which shrinks with the square root of the number of words.
MAX_CLASS_DISTANCE = (0.1, 1.1)
MAX_COMMON_DISTANCE = (0.15, 1.6)
# Every text is compared with this many languages at most, the most frequent ones, and
# with its own.
COMMON_LANGUAGES = 64
RAREST = 1e-4  # share that a character class has at least, so that its logarithm exists

# Function words that make up a good part of any prose in these languages.
COMMON_WORDS = (
    "the of and to in is that it for was on are with as be this by or an from at not "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als "
    "le la les de des et un une du en que est pour dans qui par sur pas au avec "
    "el los las del y que se por con para una su al lo como más o es"
).split()
_BIN = {w.encode(): i for i, w in enumerate(dict.fromkeys(COMMON_WORDS))}
N_COMMON = len(_BIN) + 1  # the last bin holds every other word
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"


def _byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte: lower, upper, digit, space, sentence mark,
    other ASCII, start of a non-ASCII character, inside one (not counted)."""
    kind = np.full(256, 5)
    for i in range(128):
        c = chr(i)
        if c.islower():
            kind[i] = 0
        elif c.isupper():
            kind[i] = 1
        elif c.isdigit():
            kind[i] = 2
        elif c in SPACES:
            kind[i] = 3
        elif c in ".,;:'\"?!()-":
            kind[i] = 4
    kind[0x80:0xC0] = 7
    kind[0xC0:] = 6
    return kind


_CLASS = _byte_classes()
N_CLASSES = 7
N_SUMS = 1 + N_CLASSES + N_COMMON


def class_histogram(raw: bytes) -> np.ndarray:
    """Shares of the character classes in UTF-8 text."""
    by_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    counts = np.bincount(_CLASS, weights=by_byte, minlength=8)[:N_CLASSES]
    return counts / max(counts.sum(), 1)


def common_histogram(words: list[bytes]) -> np.ndarray:
    """Shares of the common words among lower-case ``words``."""
    rest = N_COMMON - 1
    bins = np.fromiter((_BIN.get(w, rest) for w in words), np.int64, len(words))
    return np.bincount(bins, minlength=N_COMMON) / max(len(words), 1)


def js_distance(p: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of ``p`` from each row."""
    m = (p + references) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        right = np.where(references > 0, references * np.log2(references / m), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) >= 1 << 20:  # keep the triple's number within 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, inverse, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[inverse] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def language_of(docs: DataFrame) -> Column:
    return F.col("lang").cast("string") if "lang" in docs.columns else F.lit("")


def language_sums(docs: DataFrame) -> DataFrame:
    """(lang, sums): number of texts of at least ``MIN_WORDS`` words in each language,
    and the sums that make up its typical class and common-word histograms. Texts
    without a language form a group of their own.

    Classes take the geometric mean, so that a minority of junk texts, full of
    symbols that prose hardly has, doesn't shift the reference towards them.
    """
    def sums(batches):
        total: dict = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                raw = (text or "").encode()
                words = raw.lower().split()
                if len(words) >= MIN_WORDS:
                    vector = np.concatenate([[1.0], np.log(class_histogram(raw) + RAREST), common_histogram(words)])
                    total[lang] = total.get(lang, 0) + vector
        if total:
            yield pd.DataFrame({"lang": list(total), "sums": [v.tolist() for v in total.values()]})

    narrow = docs.select(language_of(docs).alias("lang"), "text")
    return (narrow.mapInPandas(sums, "lang string, sums array<double>")
            .groupBy("lang").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(N_SUMS)]).alias("sums")))


def references(sums: list) -> tuple[np.ndarray, np.ndarray]:
    """Typical class and common-word histograms, one row for each of ``sums``."""
    table = np.array([list(s) for s in sums], float).reshape(-1, N_SUMS)
    means = table[:, 1:] / np.maximum(table[:, :1], 1)
    classes = np.exp(means[:, :N_CLASSES])
    return classes / classes.sum(axis=1, keepdims=True), means[:, N_CLASSES:]


RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, class_distance double, common_distance double")


def quality_verdict(text: Column, common: tuple[np.ndarray, np.ndarray], own: Column | None = None) -> Column:
    """A struct column of the text's counts, distances and verdict. ``own`` holds the
    sums of the text's language if that is not among the ``common`` references.

    A null text counts as empty. Distances are null where there is no reference
    or the text is too short for them, and then don't reject it.
    """
    def judge(text: str | None, classes: np.ndarray, commons: np.ndarray) -> tuple:
        text = text or ""
        raw = text.encode()
        words = raw.split()
        n, repeat = len(words), repeated_words(words)
        failed = n < MIN_WORDS or 100 * repeat > MAX_REPEATED_PERCENT * n
        by_class = by_word = None
        strange = False
        if len(classes) and n >= MIN_WORDS:
            by_class = float(js_distance(class_histogram(raw), classes).min())
            by_word = float(js_distance(common_histogram(raw.lower().split()), commons).min())
            strange = any(distance > base + chance / n ** 0.5 for distance, (base, chance) in
                          ((by_class, MAX_CLASS_DISTANCE), (by_word, MAX_COMMON_DISTANCE)))
        kept = not (failed or strange)
        return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                duplicate_lines(text), repeat, failed, kept, by_class, by_word)

    names = [c.split()[0] for c in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def verdict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t, *common) for t in texts], columns=names)

    @F.pandas_udf(RESULT)
    def verdict_with_own(texts: pd.Series, sums: pd.Series) -> pd.DataFrame:
        rows = [judge(t, *(common if s is None else map(np.vstack, zip(common, references([s])))))
                for t, s in zip(texts, sums)]
        return pd.DataFrame(rows, columns=names)

    return verdict(text) if own is None else verdict_with_own(text, own)


def with_verdict(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with the column ``name``, the ``quality_verdict`` of each text."""
    table = stored(language_sums(docs), "languages")
    top = table.orderBy(F.desc(F.col("sums")[0]), "lang").limit(COMMON_LANGUAGES + 1).collect()
    rest, top = top[COMMON_LANGUAGES:], top[:COMMON_LANGUAGES]
    common = references([r["sums"] for r in top])
    if not rest:
        return docs.withColumn(name, quality_verdict(F.col("text"), common))
    # Only texts in the rarer languages are joined with theirs, so no language fills a task.
    lang, own = language_of(docs), fresh_name(docs, "own")
    is_common = F.coalesce(lang.isin([r["lang"] for r in top if r["lang"] is not None]),
                           F.lit(any(r["lang"] is None for r in top)))
    sums = table.select(F.col("lang").alias(own + "_lang"), F.col("sums").alias(own))
    rare = docs.filter(~is_common).join(sums, lang.eqNullSafe(F.col(own + "_lang")), "left")
    judged = rare.withColumn(name, quality_verdict(F.col("text"), common, F.col(own))).drop(own, own + "_lang")
    return docs.filter(is_common).withColumn(name, quality_verdict(F.col("text"), common)).unionByName(judged)


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts, distances and the verdict of every document, one row per row of ``docs``."""
    name = fresh_name(docs, "verdict")
    return with_verdict(docs, name).select("doc_id", F.col(name).alias("q")).select("doc_id", "q.*")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns."""
    name = fresh_name(docs, "verdict")
    return with_verdict(docs, name).filter(F.col(name)["kept"]).drop(name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """``quality_report`` of the ``documents`` table."""
    return quality_report(corpus_table(spark, root, "documents"))

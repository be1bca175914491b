"""Finding personal data: e-mail and network addresses, card and phone numbers.

Fixed patterns find the well-formed ones. A character tagger finds those in unusual
writing as well, such as ``name (at) host dot com`` or a phone number without a plus
sign. It is trained on spans that the patterns have labelled in the corpus, as they are
and respelled. It reads texts in overlapping windows; each character takes its tag from
the window that holds it furthest from an edge, and spans are read off the joined tags.

A span must hold what its kind can't do without, its core. Windows that can't be part
of such a span are passed over, which changes nothing in the result.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.llm.common import corpus_table, stored
from cvelake.llm.tagger import Tagger, char_ids

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 40
EDGE = (WINDOW - STRIDE) // 2  # where the next window's tags count instead
# The tagger is trained on this many places of the corpus, half of them with data of each kind alike.
TRAINING_PLACES = 1200
AROUND = 60  # characters kept before and after a training span
WINDOWS_AT_ONCE = 4096

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_numbers = {"ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]+)"),
            "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
            "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")}
_many_digits = re.compile(r"[0-9](?:\W{0,3}+[0-9]){7,}")
# What a span of each kind holds at least.
_cores = (re.compile(r"@|[aA][tT](?<![A-Za-z]..)[])}>]?\s?[\w-]++(?:\.\w|[\s\[({<]{1,2}[dD][oO][tT](?![A-Za-z]))"),
          re.compile(r"[0-9]{1,3}(?:[\s\[(]{0,2}(?:\.|[dD][oO][tT])[\s\])]{0,2}[0-9]{1,3}){3,}"), _many_digits, _many_digits)

Span = tuple[int, int, int]  # number of the kind, start, end


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Well-formed data, by kind and place; of each kind leftmost and non-overlapping."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at  # look back from each @, as trying every word would take long
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        m = _email.match(text, start)
        if m:
            end = m.end()
            spans.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    for k, kind in enumerate(KINDS[1:], 1):
        spans += [(k, m.start(), m.end()) for m in _numbers[kind].finditer(text) if _valid(kind, m[0])]
    return spans


def tags_of(spans: list[Span], start: int) -> np.ndarray:
    """Tags of a window: 0 outside, then for each kind one that begins a span and one
    that goes on. Of overlapping spans the first counts."""
    tags = np.zeros(WINDOW, np.int64)
    for kind, first, end in spans:
        a, b = max(first - start, 0), min(end - start, WINDOW)
        if a < b and not tags[a:b].any():
            tags[a:b] = 2 * kind + 2
            if first >= start:
                tags[a] = 2 * kind + 1
    return tags


def labelled_places(text: str) -> Iterator[tuple[int, str, list[Span]]]:
    """(kind, surroundings, spans in them) of each well-formed piece of data in ``text``, and
    with one kind more, of a place without any in each stretch of the text."""
    spans = sorted(pattern_spans(text), key=lambda s: s[1])
    before = 0
    for (kind, a, b), (_, after, _) in zip(spans, [*spans[1:], (0, len(text), 0)]):
        if b - a <= WINDOW:
            start = min(max(a - AROUND, before), a)
            yield kind, text[start:max(min(b + AROUND, after), b)], [(kind, a - start, b - start)]
        before = b
    at = 0
    for a, b in [*(s[1:] for s in spans), (len(text), len(text))]:
        for core in _cores:  # numbers and the like that are no personal data teach most
            m = core.search(text, at, a)
            if m:
                yield len(KINDS), text[max(m.start() - EDGE, at):min(m.end() + AROUND, a)], []
        if a > at:
            yield len(KINDS), text[at:min(at + WINDOW, a)], []
        at = max(at, b)


def training_places(docs: DataFrame, size: int) -> list[tuple[str, list[Span]]]:
    """Up to ``size`` different places of ``docs`` with their spans: half without data, and
    an equal share for each kind. Where one has too few, the others have more. They are
    taken in the order of a hash, so every part of the corpus has its chance."""
    clean = len(KINDS)

    def smallest(batches):
        groups: list[dict] = [{} for _ in range(clean + 1)]
        limits = [1 << 63] * len(groups)
        for batch in batches:
            for text in batch["text"]:
                for k, part, spans in labelled_places(text or ""):
                    rank = xxhash.xxh64_intdigest(part) >> 1
                    if rank < limits[k] and rank not in groups[k]:
                        groups[k][rank] = part, *(spans[0][1:] if spans else (0, 0))
                        if len(groups[k]) >= 2 * size:
                            groups[k] = dict(sorted(groups[k].items())[:size])
                            limits[k] = max(groups[k])
        rows = [(k, rank, *row) for k, group in enumerate(groups) for rank, row in sorted(group.items())[:size]]
        yield pd.DataFrame(rows, columns=["kind", "rank", "text", "start", "end"]).astype(
            {"kind": "int32", "rank": "int64", "text": str, "start": "int32", "end": "int32"})

    found = stored(docs.select("text").mapInPandas(smallest, "kind int, rank long, text string, start int, end int"), "places")
    chosen = []
    for kind in range(clean + 1):
        rows = found.filter(F.col("kind") == kind).distinct().orderBy("rank", "start").limit(size).collect()
        share = clean if kind == clean else 1
        chosen += [(place // share, kind, r["text"], r["start"], r["end"]) for place, r in enumerate(rows)]
    return [(text, [(kind, a, b)] if kind < clean else []) for _, kind, text, a, b in sorted(chosen)[:size]]


def respell(kind: int, found: str, rng: random.Random) -> str:
    """Well-formed data as people write it to keep it from machines, or from habit."""
    if kind == 0:
        name, _, host = found.partition("@")
        at = rng.choice([" @ ", " at ", " AT ", "(at)", "[at]", " (at) ", " [at] "])
        dot = rng.choice([".", ".", " dot ", " DOT ", "[dot]", "(dot)", " [dot] ", " . "])
        return name + at + host.replace(".", dot)
    if kind == 1:
        return ".".join(str(rng.randint(0, 255)) for _ in range(4)).replace(".", rng.choice([" . ", "[.]", "(.)", " dot ", "[dot]", "(dot)", ". "]))
    digits = re.sub("[^0-9]", "", found)
    if kind == 2:
        return rng.choice([".", "/", "_", "  ", " - ", "--", ", "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    digits = digits[:-10] + "".join(rng.choices("0123456789", k=min(len(digits), 10)))
    mark, area = rng.choice(["-", ".", " ", "/", " - ", ""]), digits[-10:-7]
    front = rng.choice(["", "", "00" + digits[:-10] + mark, digits[:-10] + mark])
    return front + rng.choice([area + mark, f"({area}) "]) + digits[-7:-4] + mark + digits[-4:]


def decoy(rng: random.Random) -> str:
    """A made-up number or phrase that looks like personal data and is none."""
    n = lambda size: "".join(rng.choices("0123456789", k=size))
    day = rng.choice("-/.").join([f"20{n(2)}", f"{rng.randint(1, 12):02}", f"{rng.randint(1, 28):02}"])
    clock = f"{rng.randint(0, 23):02}:{rng.randint(0, 59):02}"
    return rng.choice([f"{day} {clock}:{n(2)}", f"{day}T{clock}", f"{day} - {day}", f"{n(3)},{n(3)},{n(3)}", f"0.{n(9)}",
                       f"{n(1)}, {n(2)}, {n(2)}, {n(3)}, {n(2)}", f"at {n(1)}.{n(1)} percent", "at last.fm", "look at this dot here"])


def training_windows(places: list[tuple[str, list[Span]]], seed: int = 7) -> list[tuple[str, np.ndarray]]:
    """Windows with their tags: every place as it stands, and those with data also
    respelled twice and once with a decoy instead."""
    rng, examples = random.Random(seed), []
    for text, spans in places:
        versions = [(text, spans)]
        for kind, a, b in spans:
            for _ in range(2):
                new = respell(kind, text[a:b], rng)
                versions.append((text[:a] + new + text[b:], [(kind, a, a + len(new))]))
            versions.append((text[:a] + decoy(rng) + text[b:], []))
        for version, where in versions:
            low, high = (max(where[0][1] - WINDOW + EDGE, 0), max(where[0][2] - EDGE, 0)) if where else (0, AROUND)
            start = rng.randint(low, max(low, min(high, len(version) - WINDOW)))
            examples.append((version[start:start + WINDOW], tags_of(where, start)))
    return examples


def train_tagger(docs: DataFrame, size: int = TRAINING_PLACES) -> Tagger | None:
    """A tagger trained on up to ``size`` places of ``docs``, or none if no text holds data."""
    places = training_places(docs, size)
    if not any(spans for _, spans in places):
        return None
    examples = training_windows(places)
    return Tagger(2 * len(KINDS) + 1).fit(np.array([char_ids(t, WINDOW) for t, _ in examples]),
                                         np.array([t for _, t in examples]))


def window_count(length: int) -> int:
    return 1 + max(0, -(-(length - WINDOW) // STRIDE))


def owned(window: int, length: int) -> tuple[int, int]:
    """Range of the characters whose tags come from this window of a text."""
    return (window * STRIDE + EDGE if window else 0,
            (window + 1) * STRIDE + EDGE if window + 1 < window_count(length) else length)


def windows_with_cores(text: str) -> set[int]:
    """Windows that give a tag to some character of a span's core."""
    last = window_count(len(text)) - 1
    number = lambda at: min(max(at - EDGE, 0) // STRIDE, last)
    return {k for core in _cores[:3] for m in core.finditer(text) for k in range(number(m.start()), number(m.end() - 1) + 1)}


def tagged_spans(texts: list[str], tagger: Tagger, everywhere: bool = False) -> list[list[Span]]:
    """Spans that the tagger finds in each text, without overlaps. ``everywhere`` reads the
    windows without cores too, for the same result."""
    tags: list[dict[int, np.ndarray]] = [{} for _ in texts]
    todo = {(i, k) for i, t in enumerate(texts) if t
            for k in (range(window_count(len(t))) if everywhere else windows_with_cores(t))}
    while todo:
        places, todo = sorted(todo), set()
        for at in range(0, len(places), WINDOWS_AT_ONCE):
            part = places[at:at + WINDOWS_AT_ONCE]
            decoded = tagger.decode(np.array([char_ids(texts[i][k * STRIDE:k * STRIDE + WINDOW], WINDOW) for i, k in part]))
            for (i, k), row in zip(part, decoded):
                a, b = owned(k, len(texts[i]))
                tags[i][k] = row[a - k * STRIDE:b - k * STRIDE]
        for i, k in places:  # a span that reaches a window's end goes on in the next
            if tags[i][k][0] and k and k - 1 not in tags[i]:
                todo.add((i, k - 1))
            if tags[i][k][-1] and k + 1 < window_count(len(texts[i])) and k + 1 not in tags[i]:
                todo.add((i, k + 1))
    return [[s for s in _read_off(found, len(text)) if _plausible(s[0], text[s[1]:s[2]])]
            for text, found in zip(texts, tags)]


def _read_off(tags: dict[int, np.ndarray], length: int) -> list[Span]:
    """Spans of a text from the tags of its windows."""
    spans: list[Span] = []
    for k in sorted(tags):
        start = owned(k, length)[0]
        for at in np.flatnonzero(tags[k]).tolist():
            kind, goes_on = divmod(int(tags[k][at]) - 1, 2)
            at += start
            if goes_on and spans and spans[-1][0] == kind and spans[-1][2] == at:
                spans[-1] = kind, spans[-1][1], at + 1
            else:
                spans.append((kind, at, at + 1))
    return spans


def _plausible(kind: int, text: str) -> bool:
    """Whether a span of the tagger has what its kind can't do without."""
    digits = re.sub("[^0-9]", "", text)
    return bool(_cores[kind].search(text)) and (
        text[0] != "@" and text[-1] != "@", all(int(p) <= 255 for p in re.findall("[0-9]{1,4}", text)),
        13 <= len(digits) <= 19 and luhn(digits), 8 <= len(digits) <= 15)[kind]


def _as_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


RESULT = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def private_spans(text: Column, spark: SparkSession, tagger: Tagger | None) -> Column:
    """A struct column: well-formed data counted by kind, a digest of their places, and
    the places of all data found, as ``kind:start:end``. Null counts as empty."""
    model = spark.sparkContext.broadcast(tagger)

    @F.pandas_udf(RESULT)
    def find(column: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in column]
        more = tagged_spans(texts, model.value) if model.value else [[] for _ in texts]
        rows = []
        for text, tagged in zip(texts, more):
            base = pattern_spans(text)
            new = [s for s in tagged if all(s[2] <= a or s[1] >= b for _, a, b in base)]
            counts = [sum(s[0] == k for s in base) for k in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(_as_text(base).encode()).hexdigest(), _as_text(base + new)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return find(text)


def find_private_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs``, found by patterns and a tagger trained on them."""
    found = private_spans(F.col("text"), docs.sparkSession, train_tagger(docs))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """``find_private_data`` of the ``documents`` table."""
    return find_private_data(corpus_table(spark, root, "documents"))

"""Repeated passages against a plain search for the first equal run of lines."""

import random

from cvelake.llm.line_dedup import remove_repeated_passages

WORDS = 12


def clean(text):
    return [" ".join(x.lower().split()) for x in (text or "").split("\n")]


def windows(lines):
    """(start, end) of the shortest run with enough words that ends at each line."""
    full = [i for i, x in enumerate(lines) if x]
    for e in range(len(full)):
        for s in range(e, -1, -1):
            if sum(len(lines[i].split()) for i in full[s:e + 1]) >= WORDS:
                yield full[s:e + 1]
                break


def expected(rows):
    seen, out = {}, {}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    for r in order:
        own, gone = clean(rows[r][1]), set()
        for run in windows(own):
            key = tuple(own[i] for i in run)
            if key not in seen:
                seen[key] = (own, run)
                continue
            # Extend over equal lines on both sides of one line of the run.
            other, there = seen[key]
            a, b = run[-1], there[-1]
            gone.add(a)
            i, j = a - 1, b - 1
            while i >= 0 and j >= 0 and own[i] == other[j]:
                gone.add(i)
                i, j = i - 1, j - 1
            i, j = a + 1, b + 1
            while i < len(own) and j < len(other) and own[i] == other[j]:
                gone.add(i)
                i, j = i + 1, j + 1
        out[r] = "\n".join(x for i, x in enumerate((rows[r][1] or "").split("\n")) if i not in gone)
    return out


def test_passages_match_plain_search(spark):
    rng = random.Random(5)
    lines = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.randint(1, 9))) for _ in range(60)]
    passage = lines[:4] + ["x " * 14]
    rows = []
    for i in range(60):
        body = [rng.choice(lines) + f" {i} {k}" for k in range(rng.randint(0, 8))]
        if i % 3 == 0:
            body[len(body) // 2:len(body) // 2] = passage[rng.randint(0, 2):]
        rows.append((i * 7 % 60, "\n".join(body)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(df, WORDS).collect()}
    want = expected(rows)
    assert got == {rows[i][0]: text for i, text in want.items()}
    assert sum(got[i] != dict(rows)[i] for i in got) > 10


def test_odd_rows(spark):
    long_line = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, None, "a"), (2, "", "b"), (None, long_line, "c"), (3, long_line, "d"), (3, long_line, "e"),
            (4, f"{long_line}\nown line", "f"), (5, "\n".join([long_line] * 4), "g"), (6, f"  {long_line.upper()} ", "h")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r["runs"]: (r["doc_id"], r["text"], r["gone"]) for r in remove_repeated_passages(df, WORDS, "gone").collect()}
    assert got == {"a": (1, None, 0), "b": (2, "", 0), "c": (None, "", 1),
                   "d": (3, long_line, 0), "e": (3, long_line, 0), "f": (4, "own line", 1),
                   "g": (5, "", 4), "h": (6, "", 1)}
    assert remove_repeated_passages(df.limit(0), WORDS).count() == 0


def test_copies_may_differ_in_empty_lines(spark):
    lines = [f"{k} two three four five" for k in ("a", "b", "c")]
    rows = [(1, "\n".join(lines)), (2, "own\n" + "\n\n \n".join(lines) + "\n\nend"), (3, "\n".join(lines[:2]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["gone"]) for r in remove_repeated_passages(df, WORDS, "gone").collect()}
    assert got == {1: (rows[0][1], 0), 2: ("own\n\nend", 7), 3: (rows[2][1], 0)}

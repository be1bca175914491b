"""Places of matches against Python's regular expressions, in texts with very many."""

import re
import time

from pyspark.sql import functions as F

from cvelake.llm import licenses
from cvelake.llm.spans import match_spans


def test_places_of_many_matches(spark):
    text = "é 123 45, 𝄞6789 x " * 9000
    rows = spark.createDataFrame([(t,) for t in ["", "none", "12", text]], "text string")
    begun = time.time()
    for group, least in ((0, 0), (1, 3)):
        pattern = "([0-9]+)[, ]"
        got = rows.select(match_spans(F.col("text"), F.lit(pattern), group, least).alias("s")).collect()
        for row, t in zip(got, ["", "none", "12", text]):
            assert [tuple(s) for s in row["s"]] == [m.span() for m in re.finditer(pattern, t) if len(m[group]) >= least]
    assert time.time() - begun < 30


def test_notices_inside_others_in_a_long_text(spark):
    """Made-up notices; a match inside one that outranks it is dropped, however many there are."""
    found = [(i * 10, i * 10 + 8, 2, "long") for i in range(4000)] + [(i * 10 + 1, i * 10 + 5, 2, "short") for i in range(4000)]
    found += [(50, 50 + 30_000, 1, "wide"), (3, 4, 3, "high")]
    row = spark.createDataFrame([(found,)], f"m {licenses.MATCHES}")
    begun = time.time()
    kept = row.select(licenses.not_suppressed(F.col("m")).alias("m")).first()["m"]
    assert sorted(m["label"] for m in kept) == ["high"] + ["long"] * 4000 + ["wide"]
    assert time.time() - begun < 30


def test_white_space_of_any_length_between_words(spark):
    texts = ["GNU General" + " " * n + "Public License" for n in (1, 40, 41, 5000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert len({r["labels"] for r in licenses.scan_licenses(docs).collect()}) == 1
    assert all(r["matches"] for r in licenses.scan_licenses(docs).collect())

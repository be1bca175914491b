"""Scanning texts for credentials, each distinct text once.

Every version of a text is known by the hash of its content. A ledger holds, for each
content, the rules that have scanned it, with their versions, and what they found. A
run scans only what the ledger lacks and then joins the findings back to every place
where the content stands. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.llm.common import corpus_table, stored
from cvelake.llm.spans import match_spans


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``hint`` is text that any match holds (none: always search);
    a changed rule needs a new ``version`` to be applied to known contents."""
    kind: str
    pattern: str
    hint: str = ""
    value_group: int = 0
    min_length: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# Assignments are matched first and then judged by the value's length, as a short one
# may hold the beginning of another. The runs of the next two start where no such
# character stands before, which saves trying every part of a run that is too short.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         value_group=2, min_length=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", "AKIA"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", "PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}", "gh"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}", "AIza"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}", "k_live_"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", "eyJ"),
    Rule("url_login", r"://[A-Za-z0-9._~%-]{1,64}:[^\s/@:]{3,128}@", "://"),
)
RULES = BASE_RULES + MORE_RULES
SPANS = "array<struct<start: int, rank: int, end: int, kind: string, rule: string>>"


def _scan(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's spans in ``text``; ``rank`` orders kinds that start at one place."""
    spans = F.transform(match_spans(text, F.lit(rule.pattern), rule.value_group, rule.min_length),
                        lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(rule.kind).alias("kind"),
                                           F.lit(rule.key).alias("rule")))
    likely = text.contains(rule.hint) if rule.hint else text.rlike(rule.pattern)
    return F.when(likely, spans.cast(SPANS)).otherwise(F.array().cast(SPANS))


def content_key(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_contents(texts: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows (content, rules, spans) for the column ``text`` of ``texts``:
    one for each distinct content that some rule, in its present version, hasn't seen.
    ``rules`` lists those that scanned it now. Null counts as empty."""
    contents = texts.select(content_key(F.col("text")).alias("content"), "text").dropDuplicates(["content"])
    text = F.coalesce("text", F.lit(""))
    keys = F.array(*[F.lit(r.key) for r in rules])
    if ledger is None:
        found = [_scan(text, r, i) for i, r in enumerate(rules)]
        return contents.select("content", keys.alias("rules"), F.flatten(F.array(*found)).alias("spans"))
    seen = ledger.groupBy("content").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    due = (contents.join(seen, "content", "left")
           .withColumn("rules", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))))
           .filter(F.size("rules") > 0))
    found = [F.when(F.array_contains("rules", r.key), _scan(text, r, i)).otherwise(F.array().cast(SPANS))
             for i, r in enumerate(rules)]
    return due.select("content", "rules", F.flatten(F.array(*found)).alias("spans"))


def findings(texts: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for every row of ``texts``: what the present versions of ``rules``
    have found in its content, in the order of their places. What earlier versions found
    stays in the ledger and isn't returned."""
    valid = F.array(*[F.lit(r.key) for r in rules])
    with_spans = (ledger.withColumn("spans", F.filter("spans", lambda s: F.array_contains(valid, s["rule"])))
                  .filter(F.size("spans") > 0)
                  .groupBy("content").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")))
    places = texts.select("doc_id", content_key(F.col("text")).alias("content"))
    return (places.join(with_spans, "content", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their places,
    and the places of all kinds."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    found = findings(docs, stored(scan_contents(docs), "secrets"))

    def count(rule: Rule) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}")

    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *map(count, BASE_RULES),
                        F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))

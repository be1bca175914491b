"""Finding licence notices by ordered signatures.

Each signature is a regular expression with a keyword that all its matches hold, a label
and a priority. Signatures are tried only on texts that have their keyword, whatever
white space, commas or hyphens stand between its words. A match inside another one of higher priority, or
of the same priority and longer, is suppressed. Everything runs in Spark's own
functions, row by row, so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.llm.common import corpus_table
from cvelake.llm.spans import in_runs, match_spans, once


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: str  # lower case, with single spaces between words
    pattern: str
    priority: int


# Licences by label: a keyword, and how their names are written. A space stands for any
# white space or comma; {v} for "version", "v" or nothing.
NAMES = r"""
gpl-3.0        | general public | (GNU )?General Public License {v}3(\.0)?
gpl-2.0        | general public | (GNU )?General Public License {v}2(\.0)?
gpl-1.0        | general public | (GNU )?General Public License {v}1(\.0)?
lgpl-3.0       | lesser general | (GNU )?Lesser General Public License {v}3(\.0)?
lgpl-2.1       | lesser general | (GNU )?Lesser General Public License {v}2\.1
lgpl-2.0       | library general | (GNU )?Library General Public License {v}2(\.0)?
agpl-3.0       | affero         | (GNU )?Affero General Public License {v}3(\.0)?
gfdl-1.3       | documentation license | (GNU )?Free Documentation License {v}1\.3
gfdl-1.2       | documentation license | (GNU )?Free Documentation License {v}1\.2
apache-2.0     | apache         | Apache (Software )?License {v}2(\.0)?
apache-1.1     | apache         | Apache (Software )?License {v}1\.1
mit            | mit license    | MIT License
mit            | expat license  | Expat License
mit-0          | mit no attribution | MIT No Attribution( License)?
bsd-2-clause   | bsd            | (BSD 2-Clause|Simplified BSD|FreeBSD) License
bsd-3-clause   | bsd            | (BSD 3-Clause|New BSD|Modified BSD|Revised BSD) License
bsd-4-clause   | bsd            | (BSD 4-Clause|Original BSD) License
0bsd           | bsd            | (Zero-Clause BSD|BSD Zero Clause) License
isc            | isc license    | ISC License
mpl-2.0        | mozilla        | Mozilla Public License {v}2(\.0)?
mpl-1.1        | mozilla        | Mozilla Public License {v}1\.1
epl-2.0        | eclipse        | Eclipse Public License( -)? {v}2(\.0)?
epl-1.0        | eclipse        | Eclipse Public License( -)? {v}1(\.0)?
cddl-1.1       | common development | Common Development and Distribution License {v}1\.1
cddl-1.0       | common development | Common Development and Distribution License {v}1(\.0)?
cpl-1.0        | common public  | Common Public License {v}1(\.0)?
eupl-1.2       | european union public | European Union Public Licen[cs]e {v}1\.2
eupl-1.1       | european union public | European Union Public Licen[cs]e {v}1\.1
artistic-2.0   | artistic       | Artistic License {v}2(\.0)?
artistic-1.0   | artistic       | Artistic License {v}1(\.0)?
bsl-1.0        | boost          | Boost Software License( -)? {v}1(\.0)?
busl-1.1       | business source | Business Source License {v}1\.1
sspl-1.0       | server side    | Server Side Public License {v}1(\.0)?
elastic-2.0    | elastic        | Elastic License {v}2(\.0)?
zlib           | zlib           | (zlib|zlib/libpng) License
libpng-2.0     | png reference  | PNG Reference Library License {v}2
openssl        | openssl        | OpenSSL License
python-2.0     | python software | Python Software Foundation License( {v}2(\.0)?)?
php-3.01       | php license    | PHP License {v}3\.01
ruby           | ruby license   | Ruby License
vim            | vim license    | Vim License
postgresql     | postgresql     | PostgreSQL License
unlicense      | unlicense      | (The )?Unlicense
wtfpl          | what the fuck  | Do What The Fuck You Want To Public License
ofl-1.1        | open font      | (SIL )?Open Font License {v}1\.1
odbl-1.0       | open database  | Open (Data Commons Open )?Database License( \(?ODbL\)?)?( {v}1\.0)?
odc-by-1.0     | open data commons | Open Data Commons Attribution License( {v}1\.0)?
pddl-1.0       | public domain dedication | (Open Data Commons )?Public Domain Dedication and License( {v}1\.0)?
ms-pl          | microsoft public | Microsoft Public License
ms-rl          | microsoft reciprocal | Microsoft Reciprocal License
afl-3.0        | academic free  | Academic Free License {v}3(\.0)?
osl-3.0        | open software license | Open Software License {v}3(\.0)?
upl-1.0        | universal permissive | Universal Permissive License( {v}1\.0)?
ncsa           | ncsa           | (University of Illinois/)?NCSA (Open Source )?License
w3c            | w3c            | W3C Software (Notice and )?License
x11            | x11            | X11 License
mulanpsl-2.0   | mulan          | Mulan (Permissive Software License|PSL) {v}2
ecl-2.0        | educational community | Educational Community License {v}2(\.0)?
cecill-2.1     | cecill         | CeCILL( Free Software)? License( Agreement)? {v}2\.1
ipl-1.0        | ibm public     | IBM Public License {v}1(\.0)?
"""
# Notices without a version or a name, in the words of the licences themselves.
PHRASES = r"""
gpl            | general public | (GNU )?General Public License | 1
lgpl           | lesser general | (GNU )?Lesser General Public License | 2
agpl           | affero         | (GNU )?Affero General Public License | 2
apache         | apache         | Apache (Software )?License | 1
bsd            | bsd            | BSD([- ]style)? License | 1
mozilla        | mozilla        | Mozilla Public License | 1
cc0-1.0        | cc0            | CC0( 1\.0)?( Universal)? | 3
cc0-1.0        | creative commons zero | Creative Commons Zero( {v}1\.0)?( Universal)? | 3
mit            | permission is hereby granted | Permission is hereby granted free of charge to any person obtaining a copy | 2
isc            | permission to use | Permission to use copy modify and/or distribute this software for any purpose | 2
bsd            | redistribution and use | Redistribution and use in source and binary forms with or without modification | 2
public-domain  | public domain  | (released|dedicated|placed|is) (in|into|to) the public domain | 1
proprietary    | all rights reserved | All rights reserved | 0
copyright      | copyright      | Copyright (\(c\) |© )?(19|20)[0-9][0-9] | 0
"""
CREATIVE_COMMONS = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives",
                    "by-nc": "Attribution-NonCommercial", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
                    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
SCORES = (0.3, 0.6, 0.8, 0.9, 1.0)  # by priority


def _spelt(words: str) -> str:
    """A name as a pattern: any case, white space or commas between words."""
    spelt = words.replace("{v}", r"(version |v\.?( )?)?").replace(" ", r"[\s,]++")
    return rf"(?i)(?<![\w-]){spelt}(?![\w-])"


def signatures() -> list[Signature]:
    """All signatures, of the highest priority first: identifier tags, then names with
    a version, then names without one, then general phrases."""
    split = lambda table: [[x.strip() for x in line.rsplit(" | ")] for line in table.strip().splitlines()]
    names = [(label, key, words) for label, key, words in split(NAMES)]
    found = [Signature(label, key, _spelt(words), 3) for label, key, words in names]
    found += [Signature(label, key, _spelt(words), int(priority)) for label, key, words, priority in split(PHRASES)]
    labels = [label for label, _, _ in names]
    for kind, title in CREATIVE_COMMONS.items():
        short = f"cc {kind}".replace("-", " ")
        found.append(Signature(f"cc-{kind}", short, rf"(?i)(?<![\w-])CC[\s-]{kind}(?![\w-])", 2))
        found.append(Signature(f"cc-{kind}", "creative commons", _spelt(f"Creative Commons {title}"), 2))
        for v in CC_VERSIONS:
            number = v.replace(".", r"\.")
            found.append(Signature(f"cc-{kind}-{v}", short, rf"(?i)(?<![\w-])CC[\s-]{kind}[\s-]{number}(?![\w-])", 3))
            found.append(Signature(f"cc-{kind}-{v}", "creativecommons.org",
                                   rf"(?i)creativecommons\.org/licenses/{kind}/{number}(?![\w-])", 4))
            labels.append(f"cc-{kind}-{v}")
    found += [Signature(label, "spdx license identifier",
                        r"(?i)SPDX-License-Identifier:\s{0,9}" + label.replace(".", r"\.") + r"(-only|-or-later)?(?![\w.-])", 4)
              for label in dict.fromkeys(labels)]
    return sorted(found, key=lambda s: -s.priority)


# Words of the base phrases, whose places are counted: letters, digits and everything
# beyond ASCII, lower-cased from A-Z only.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
BASE = rf"(?i)(?<!{_WORD})(?:" + "|".join(p.replace(" ", _GAP + "+") for p in BASE_PHRASES) + rf")(?!{_WORD})"

MATCHES = "array<struct<start: int, end: int, priority: int, label: string>>"


def license_matches(text: Column) -> Column:
    """Array of (start, end, priority, label) of the signatures found in ``text``,
    without those that lie inside a match that outranks them."""
    rules = signatures()
    table = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                               F.lit(r.pattern).alias("pattern"), F.lit(r.priority).alias("priority")) for r in rules])
    keywords = F.array(*[F.lit(k) for k in dict.fromkeys(r.keyword for r in rules)])
    low = F.regexp_replace(F.lower(text), r"[\s,-]+", " ")  # a keyword may run over a line end
    # As elements of arrays, the text is prepared and searched once and not for every signature.
    present = F.transform(F.array(low), lambda t: F.filter(keywords, lambda k: F.contains(t, k)))
    due = F.transform(present, lambda p: F.filter(table, lambda r: F.array_contains(p, r["keyword"])))[0]
    found = F.flatten(F.transform(due, lambda r: F.transform(
        match_spans(text, r["pattern"]),
        lambda s: F.struct(s["start"], s["end"], r["priority"].alias("priority"), r["label"].alias("label")))))
    return F.array_distinct(found).cast(MATCHES)


def not_suppressed(matches: Column) -> Column:
    """``matches`` without those inside another one of higher priority, or of the same
    priority and longer."""
    def outranks(o: Column, m: Column) -> Column:
        higher = (o["priority"] > m["priority"]) | (
            (o["priority"] == m["priority"]) & (o["end"] - o["start"] > m["end"] - m["start"]))
        return (o["start"] <= m["start"]) & (o["end"] >= m["end"]) & higher

    def kept(ordered: Column) -> Column:
        # Only runs of neighbours that reach around a match can hold one that contains it.
        runs = F.transform(in_runs(ordered), lambda run: F.struct(
            run[0]["start"].alias("start"), F.array_max(F.transform(run, lambda m: m["end"])).alias("end"), run.alias("run")))
        return once(runs, lambda rs: F.filter(ordered, lambda m: ~F.exists(rs, lambda r: (
            r["start"] <= m["start"]) & (r["end"] >= m["end"]) & F.exists(r["run"], lambda o: outranks(o, m)))))

    return F.when(F.size(matches) > 1, once(F.array_sort(matches), kept)).otherwise(matches)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in every row of ``docs``; a null text counts as empty.

    ``n_base`` counts the base phrases, and ``first_word`` and ``last_word`` are the
    numbers of the words where the first and the last of them begin. ``matches`` holds
    the signatures found, ``labels`` theirs and the base labels, ``score`` the
    confidence of the best one.
    """
    words = lambda text: F.regexp_count(text, F.lit(_WORD + "+")).cast("long")
    text = F.coalesce("text", F.lit(""))
    has_base = F.col("text").rlike(BASE)
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", words(F.col("text")).alias("n_words"),
        F.when(has_base, F.regexp_extract_all("text", F.lit(BASE), F.lit(0))).alias("hits"),
        F.when(has_base, F.split("text", BASE, -1)).alias("between"), license_matches(F.col("text")).alias("found"))
    last = F.element_at("hits", -1)
    begins = lambda hit: {label: F.lower(F.substring(hit, 1, 1)) == phrase[0] for phrase, label in BASE_PHRASES.items()}
    label = lambda hit: reduce(lambda c, x: c.when(x[1], x[0]), begins(hit).items(), F.when(F.lit(False), ""))
    length = reduce(lambda c, p: c.when(F.lower(F.substring(last, 1, 1)) == p[0], len(p.split())), BASE_PHRASES,
                    F.when(F.lit(False), 0))
    base = F.coalesce(F.array_sort(F.array_distinct(F.transform("hits", label))), F.array().cast("array<string>"))
    rows = rows.select("doc_id", "n_words", F.coalesce(F.size("hits"), F.lit(0)).alias("size"),
                       words(F.col("between")[0]).alias("first_word"),
                       (F.col("n_words") - words(F.element_at("between", -1)) - length).alias("last_word"),
                       base.alias("base"), not_suppressed(F.col("found")).alias("matches"))
    score = F.array_max(F.transform("matches", lambda m: F.element_at(F.array(*map(F.lit, SCORES)), m["priority"] + 1)))
    return rows.select(
        "doc_id", "n_words", F.greatest("size", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.transform("matches", lambda m: m["label"]))), ",").alias("labels"),
        F.coalesce(score, F.when(F.size("base") > 0, SCORES[1]), F.lit(0.0)).cast("double").alias("score"), "matches")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """``scan_licenses`` of the ``documents`` table."""
    return scan_licenses(corpus_table(spark, root, "documents"))

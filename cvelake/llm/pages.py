"""Extracting the main text of web pages by the templates of their hosts.

Pages of one host come from one template. Its tokens, tags in their place and blocks of
fixed text, occur equally often on the same pages: they share an occurrence vector.
Tokens with equal vectors form a class, and the classes found on most pages of a host make
up its template. The article is told by the elements around it, apart from menus, adverts
and the like; what the template leaves of it is the page's own text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.llm.common import corpus_table, stored

# A host needs this many pages, and a class this many tags and words, to count as a template.
MIN_PAGES = 4
MIN_TOKENS = 3

_token = re.compile(
    r"""<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|select|object|title)\b.*?(?:</\1\s*>|$)"""
    # A quoted value may hold a closing bracket. A tag that never ends takes in all that follows.
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.I | re.S)
_attribute = re.compile(r"""(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)

BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SPACED = {"br", "td", "th", "img"}
ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "head"}
# Words that mark an element as no part of the article, if a name in its class, id or role
# consists of them and of words that only tell its place or form.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside complementary footer contentinfo masthead topbar toolbar cookie cookies consent gdpr "
    "notice notices notification alert popup modal overlay comment comments commentlist respond replies disqus share sharing "
    "social related recommended newsletter subscribe subscription signup login search pagination pager skip widget".split())
PLAIN_WORDS = set(
    "site page box block wrapper wrap container inner outer top bottom left right area section list item items bar slot unit "
    "group panel primary secondary main global posts articles stories links buttons form text message js".split())


def _is_aside_name(name: str) -> bool:
    words = {w for w in re.split(r"[^a-z]+", name) if w}
    return not ASIDE_WORDS.isdisjoint(words) and words <= ASIDE_WORDS | PLAIN_WORDS


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return True
    for name, value in _attribute.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style":
            if "display:none" in value.replace(" ", ""):
                return True
        elif any(map(_is_aside_name, value.split())) or "header" in value.split() and not in_article:
            return tag not in ("html", "body", "article", "main")
    return False


def read_page(html: str | None, misnamed: frozenset[int] = frozenset()) -> tuple[list[str], list[str]]:
    """The blocks of text of a page's article, and its other tokens: the path
    of each tag, and the blocks outside the article.

    The article is what stands in ``article`` or ``main`` elements, or in the whole body
    if there is none. Character references are decoded, white space becomes one space.
    If nothing is left of a page, a name was wrong: that of the element with the most text
    is passed over. ``misnamed`` holds the places of such elements.
    """
    inside: dict[bool, list[str]] = {True: [], False: []}
    text: list[str] = []
    tags: list[str] = []
    # Tag, whether it is aside, whether it is in the article, and where the outermost element
    # begins that only its name puts aside.
    path: list[tuple[str, bool, bool, int | None]] = []
    named: dict[int | None, int] = defaultdict(int)  # characters of text in each of these

    def end_block() -> None:
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            inside[bool(path) and path[-1][2]].append(block)

    at, html = 0, html or ""
    for m in _token.finditer(html):
        if m.start() > at:
            if not (path and path[-1][1]):
                text.append(html[at:m.start()])
            elif not html[at:m.start()].isspace():
                named[path[-1][3]] += m.start() - at
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in SPACED:
            text.append(" ")
        if tag in BLOCKS:
            end_block()
        if m[2]:
            names = [p[0] for p in path]
            if tag in names:
                del path[len(names) - 1 - names[::-1].index(tag):]
            continue
        if tag in BLOCKS and path:  # a new block ends an open paragraph, an item the one before
            for k in range(len(path) - 1, -1, -1):
                if path[k][0] == "p" or path[k][0] == tag == "li":
                    del path[k:]
                    break
                if path[k][0] in BLOCKS:
                    break
        tags.append("/".join(p[0] for p in path[-6:]) + "/" + tag + m[4].strip()[:40])
        if tag not in VOID:
            _, aside, article, name = path[-1] if path else ("", False, False, None)
            article = article or tag in ("article", "main")
            if not aside and _is_aside(tag, "" if m.start() in misnamed else m[4], article):
                aside, name = True, None if _is_aside(tag, "", article) else m.start()
            path.append((tag, aside, article, name))
    if not (path and path[-1][1]):
        text.append(html[at:])
    end_block()
    named.pop(None, None)
    if named and not inside[True] and not inside[False]:
        return read_page(html, misnamed | {max(named, key=named.get)})
    return (inside[True], tags + inside[False]) if inside[True] else (inside[False], tags)


def host_of(url: str | None) -> str:
    found = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)", (url or "").strip(), re.I)
    return found[1].lower() if found else ""


def _key(token: str) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(token)).view(np.int64))


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, fixed): for each host the blocks of text that belong to its template, as
    hashes. Hosts without any are left out."""
    def occurrences(batches):
        """Per host and token: number of pages, a hash of the occurrence vector, which is
        the sum (exclusive or) of a hash for each page and count, and number of words."""
        for batch in batches:
            found: dict = defaultdict(lambda: [0, 0, 1])
            for url, html in zip(batch["url"], batch["html"]):
                host = host_of(url)
                if not host or not html:
                    continue
                blocks, tags = read_page(html)
                counts: dict = defaultdict(int)
                for token in tags:
                    counts[_key(token), False] += 1
                for block in blocks:
                    counts[_key(block), True] += 1
                words = {_key(block): block.count(" ") + 1 for block in blocks}
                counts[0, False] = 1  # stands on every page, so it counts the host's pages
                page = xxhash.xxh64_intdigest(f"{url}\n{html}")
                for (token, is_text), n in counts.items():
                    entry = found[host, token, is_text]
                    entry[0] += 1
                    entry[1] ^= xxhash.xxh64_intdigest(n.to_bytes(8, "big"), page)
                    if is_text:
                        entry[2] = words[token]
            rows = [(*k, n, int(np.uint64(v).view(np.int64)), w) for k, (n, v, w) in found.items()]
            yield pd.DataFrame(rows, columns=["host", "token", "is_text", "n_pages", "vector", "words"]).astype(
                {"host": str, "token": "int64", "is_text": bool, "n_pages": "int64", "vector": "int64", "words": "int64"})

    # A page that is stored more than once counts once. Only hashes are compared.
    content = F.xxhash64("url", "html")
    repeated = (pages.select("page_id", content.alias("content")).groupBy("content")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    again = (pages.select("page_id", content.alias("content")).join(repeated, "content")
             .filter("page_id <> first").select("page_id"))
    # As a table of known size, it is sent to all tasks if small, so that no page moves.
    again = stored(again, "repeated-pages")
    tokens = (pages.join(again, "page_id", "left_anti").select("url", "html").mapInPandas(
        occurrences, "host string, token long, is_text boolean, n_pages long, vector long, words long")
        .groupBy("host", "token", "is_text").agg(F.sum("n_pages").alias("n_pages"), F.bit_xor("vector").alias("vector"),
                                                    F.max("words").alias("words")))
    classes = tokens.groupBy("host", "vector").agg(
        F.max("n_pages").alias("n_pages"), F.sum("words").alias("size"),
        F.collect_list(F.when(F.col("is_text") & (F.col("n_pages") >= MIN_PAGES), F.col("token"))).alias("fixed"))
    # A page of another make, such as an error page, doesn't undo the template of the others.
    by_host = classes.groupBy("host").agg(
        F.max("n_pages").alias("pages"),
        F.collect_list(F.when((F.col("size") >= MIN_TOKENS) & (F.size("fixed") > 0), F.struct("n_pages", "fixed"))).alias("classes"))
    fixed = F.flatten(F.transform(F.filter("classes", lambda c: 2 * c["n_pages"] > F.col("pages")), lambda c: c["fixed"]))
    return (by_host.filter(F.col("pages") >= MIN_PAGES).select("host", fixed.alias("fixed")).filter(F.size("fixed") > 0))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``: the article's blocks,
    joined by an empty line. Pages without html or text have an empty one.

    Fixed text of the host's template is left out. An article without any other text is
    a copy of others on its host and stays whole.
    """
    templates = stored(host_templates(pages), "templates")

    @F.pandas_udf("host string, blocks array<string>, keys array<long>")
    def read(urls: pd.Series, htmls: pd.Series) -> pd.DataFrame:
        rows = []
        for url, html in zip(urls, htmls):
            blocks = read_page(html)[0]
            rows.append((host_of(url), blocks, [_key(b) for b in blocks]))
        return pd.DataFrame(rows, columns=["host", "blocks", "keys"])

    rows = pages.select("page_id", "url", read("url", "html").alias("page")).select("page_id", "url", "page.*")
    joined = rows.join(templates, "host", "left")
    own = F.filter("blocks", lambda b, i: ~F.array_contains("fixed", F.col("keys")[i]))
    whole, rest = F.array_join("blocks", "\n\n"), F.array_join(own, "\n\n")
    text = F.when(F.col("fixed").isNotNull() & (F.length(rest) > 0), rest).otherwise(whole)
    return joined.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_pages(corpus_table(spark, root, "pages"))

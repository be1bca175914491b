"""Strict decoding of JSON documents into Spark VARIANT values.

A document is accepted only when it is exactly one JSON object in strict
syntax (double quotes, no NaN, no raw control characters, nothing but white
space after it). ``try_parse_json`` is strict about syntax but stops reading
after the first value, so the text is wrapped as ``[<doc>, <end marker>]``:
any trailing text then breaks the array or shows up as an extra element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"
_END_MARKER = "\\u0000end-of-document"
_END_MARKER_VALUE = "\u0000end-of-document"


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substring(text, 2, 2147483647)).otherwise(text)


def vget(v: Column, path: str, type_: str) -> Column:
    """``try_variant_get``: the value at ``path`` cast to ``type_``, NULL if absent or mistyped."""
    return F.try_variant_get(v, path, type_)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (a one-field struct cast reads no other field)."""
    return vget(v, "$", "struct<_probe:variant>").isNotNull()


def is_array(v: Column) -> Column:
    return vget(v, "$", "array<variant>").isNotNull()


def present(v: Column) -> Column:
    """True when the variant exists and is not a JSON null."""
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(True))


def wrapped_parse(text: Column) -> Column:
    """``[<text>, <end marker>]`` parsed strictly as a VARIANT (NULL if not JSON)."""
    return F.try_parse_json(F.concat(F.lit("["), strip_bom(text), F.lit(f',"{_END_MARKER}"]')))


def unwrap_object(wrapped: Column) -> Column:
    """The document from ``wrapped_parse`` when it is exactly one JSON object, else NULL."""
    doc = vget(wrapped, "$[0]", "variant")
    ok = (
        (F.coalesce(vget(wrapped, "$[1]", "string"), F.lit("")) == F.lit(_END_MARKER_VALUE))
        & vget(wrapped, "$[2]", "variant").isNull()
        & is_object(doc)
    )
    return F.when(ok, doc)

"""Record normalisation: JSON record documents to relational rows.

Every function takes and returns DataFrames. The document stays a VARIANT
until one typed projection (``record_fields``) pulls out only what the
record tables need, so wrong-typed leaves deep inside a document null that
leaf instead of failing the job or discarding the record.

Document order is the CNA container first, then each ADP container in list
order; the ``pos`` columns carry it because Spark rows have no order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cvelake.functions.json_docs import is_array, is_object, present, unwrap_object, vget, wrapped_parse
from cvelake.functions.paths import id_from_path, is_record_path
from cvelake.session import spread_for_parsing

# Score blocks of a metrics entry, in the order they are read.
CVSS_KEYS = ["cvssV4_0", "cvssV3_1", "cvssV3_0", "cvssV2_0"]

# SSVC decision option keys and the columns they fill.
SSVC_OPTIONS = {"exploitation": "Exploitation", "automatable": "Automatable",
                "technical_impact": "Technical Impact"}

_META_TYPE = ("struct<cveId:variant,state:string,dateReserved:string,"
              "datePublished:string,dateUpdated:string>")
_AFFECTED_TYPE = "array<struct<vendor:variant,product:variant>>"
_PROBLEM_TYPES_TYPE = "array<struct<descriptions:array<struct<cweId:variant,description:string>>>>"
_SSVC_TYPE = "struct<timestamp:string,options:array<map<string,string>>>"
_KEV_TYPE = "struct<dateAdded:string,reference:string>"


def _nonempty(c: Column) -> Column:
    return F.coalesce(F.length(c) > 0, F.lit(False))


def _is_text(v: Column) -> Column:
    """True when the variant is a JSON string that isn't empty."""
    return F.coalesce((F.schema_of_variant(v) == F.lit("STRING")) & (F.length(vget(v, "$", "string")) > 0), F.lit(False))


def _arr(c: Column) -> Column:
    """NULL arrays as empty ones, so ``concat`` and ``flatten`` never turn NULL."""
    return F.coalesce(c, F.array())


# --------------------------------------------------------------------------
# Decoding and validity
# --------------------------------------------------------------------------

def decode_documents(df: DataFrame, content: str = "content") -> DataFrame:
    """``df`` plus ``doc`` (VARIANT, NULL when invalid) and ``valid``.

    A document is valid when the content is not NULL, is exactly one strict
    JSON object after one leading byte-order mark is dropped, and its
    ``cveMetadata`` and ``containers`` are objects and ``containers.adp`` an
    array wherever they are present and not null.

    Each step sits behind a one-element generator so that the parse and the
    unwrapped document are computed once per row: later expressions read
    them as columns instead of re-evaluating the parse at every reference.
    """
    cols = [F.col(c) for c in df.columns]
    # Hash on the row's other columns (path, seq, ...), not the document text.
    df = spread_for_parsing(df, [c for c in df.columns if c != content] or None)
    step = df.select(*cols, F.explode(F.array(wrapped_parse(F.col(content)))).alias("_w"))
    step = step.select(*cols, F.explode(F.array(unwrap_object(F.col("_w")))).alias("doc"))
    doc = F.col("doc")
    meta = vget(doc, "$.cveMetadata", "variant")
    containers = vget(doc, "$.containers", "variant")
    adp = vget(doc, "$.containers.adp", "variant")
    shape_ok = (
        doc.isNotNull()
        & (~present(meta) | is_object(meta))
        & (~present(containers) | is_object(containers))
        & (~present(adp) | is_array(adp))
    )
    return step.select(*cols, "doc", F.coalesce(shape_ok, F.lit(False)).alias("valid"))


def _doc_cve_id(doc: Column) -> Column:
    """``cveMetadata.cveId`` as text; strings as written, other values as JSON text."""
    v = vget(doc, "$.cveMetadata.cveId", "variant")
    return F.when(present(v), vget(v, "$", "string"))


def _doc_string_id(doc: Column) -> Column:
    """``cveMetadata.cveId`` when it is a JSON string, else NULL."""
    v = vget(doc, "$.cveMetadata.cveId", "variant")
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), vget(v, "$", "string"))


def parse_records(files: DataFrame) -> DataFrame:
    """Valid record documents: ``path``, ``cve_id_in_doc`` and the ``doc`` VARIANT.

    Invalid rows are dropped without failing the job; ``checked_records``
    keeps them for quarantine.
    """
    decoded = decode_documents(files)
    return decoded.filter("valid").select("path", _doc_cve_id(F.col("doc")).alias("cve_id_in_doc"), "doc")


def checked_records(files: DataFrame) -> DataFrame:
    """Every row of ``files`` with the outcome of its parse: (path, cve_id_in_doc, valid,
    reason). ``reason`` is ``absent`` or ``invalid`` for rows that ``parse_records`` drops."""
    reason = F.when(F.col("content").isNull(), "absent").when(~F.col("valid"), "invalid")
    return decode_documents(files).select(
        "path", F.when(F.col("valid"), _doc_cve_id(F.col("doc"))).alias("cve_id_in_doc"), "valid", reason.alias("reason"))


def resolve_record_ids(revisions: DataFrame) -> DataFrame:
    """Revisions of record files with valid documents, each with its record id.

    The id is ``cveMetadata.cveId`` when it is a non-empty string, else the id
    written in the path; rows with neither are dropped. Returns the revision
    columns plus ``cve_id`` and the decoded ``doc``.
    """
    decoded = decode_documents(revisions.filter(is_record_path(F.col("path"))))
    doc_id = _doc_string_id(F.col("doc"))
    cve_id = F.when(_nonempty(doc_id), doc_id).otherwise(id_from_path(F.col("path")))
    return (decoded.filter("valid")
            .withColumn("cve_id", cve_id)
            .filter(F.col("cve_id").isNotNull())
            .drop("valid"))


# --------------------------------------------------------------------------
# Typed projection of the parts the record tables read
# --------------------------------------------------------------------------

def _metric(m: Column) -> Column:
    other = vget(m, "$.other", "variant")
    other_type = vget(other, "$.type", "string")
    content = vget(other, "$.content", "variant")
    fields = [vget(m, f"$.{k}", "map<string,string>").alias(k) for k in CVSS_KEYS]
    fields += [
        other_type.alias("other_type"),
        F.when(other_type == "ssvc", vget(content, "$", _SSVC_TYPE)).alias("ssvc"),
        F.when(other_type == "kev", vget(content, "$", _KEV_TYPE)).alias("kev"),
    ]
    return F.struct(*fields)


def _container(c: Column, source: str) -> Column:
    return F.struct(
        F.lit(source).alias("source"),
        _arr(vget(c, "$.affected", _AFFECTED_TYPE)).alias("affected"),
        _arr(vget(c, "$.problemTypes", _PROBLEM_TYPES_TYPE)).alias("problemTypes"),
        F.transform(_arr(vget(c, "$.metrics", "array<variant>")), _metric).alias("metrics"),
    )


def record_fields(doc: Column) -> Column:
    """The typed record: metadata and the containers in document order."""
    meta = vget(doc, "$.cveMetadata", _META_TYPE)
    cna = vget(doc, "$.containers.cna", "variant")
    adp = _arr(vget(doc, "$.containers.adp", "array<variant>"))
    containers = F.concat(
        F.when(present(cna), F.array(_container(cna, "cna"))).otherwise(F.array()),
        F.transform(F.filter(adp, present), lambda a: _container(a, "adp")),
    )
    return F.struct(
        meta.getField("state").alias("state"),
        meta.getField("dateReserved").alias("date_reserved"),
        meta.getField("datePublished").alias("date_published"),
        meta.getField("dateUpdated").alias("date_updated"),
        containers.alias("containers"),
    )


def winning_records(files: DataFrame) -> DataFrame:
    """One typed record per id from a tree of record files.

    Keeps record-shaped paths with valid documents and a non-empty
    ``cveMetadata.cveId`` (the path is never used as the id here). When
    several files give one id, the greatest path wins. The winner is chosen
    before any children are exploded, so a losing file contributes nothing.
    Returns ``cve_id``, ``path`` and the typed ``rec`` struct.
    """
    parsed = parse_records(files.filter(is_record_path(F.col("path"))))
    typed = (parsed.filter(_nonempty(F.col("cve_id_in_doc")))
             .select(F.col("cve_id_in_doc").alias("cve_id"), "path",
                     record_fields(F.col("doc")).alias("rec")))
    # A partial aggregate: each id keeps one candidate per task before the shuffle.
    return (typed.groupBy("cve_id")
            .agg(F.max_by(F.struct("path", "rec"), F.col("path")).alias("w"))
            .select("cve_id", "w.path", "w.rec"))


# --------------------------------------------------------------------------
# Per-record derivations (no shuffle: they work on the winning row's arrays)
# --------------------------------------------------------------------------

def _has_key(key: str):
    # One-argument lambdas only: Spark passes an index to two-argument ones.
    return lambda o: F.map_contains_key(o, F.lit(key))


def _field(name: str):
    return lambda x: x.getField(name)


def _adp_metrics(rec: Column) -> Column:
    adp = F.filter(rec.getField("containers"), lambda c: c.getField("source") == "adp")
    return F.flatten(F.transform(adp, lambda c: c.getField("metrics")))


def _ssvc_blocks(rec: Column) -> Column:
    return F.transform(
        F.filter(_adp_metrics(rec), lambda m: m.getField("ssvc").isNotNull()),
        lambda m: m.getField("ssvc"))


def ssvc_columns(rec: Column) -> list[Column]:
    """Exploitation, automatable, technical impact and SSVC timestamp.

    The last occurrence of each option key wins, even an explicit null; the
    timestamp is the last non-empty one.
    """
    blocks = _ssvc_blocks(rec)
    options = F.flatten(F.transform(blocks, lambda b: _arr(b.getField("options"))))
    cols = []
    for name, key in SSVC_OPTIONS.items():
        having = F.filter(options, _has_key(key))
        cols.append(F.try_element_at(F.try_element_at(having, F.lit(-1)), F.lit(key)).alias(name))
    stamps = F.filter(F.transform(blocks, lambda b: b.getField("timestamp")), _nonempty)
    cols.append(F.try_element_at(stamps, F.lit(-1)).alias("ssvc_timestamp"))
    return cols


def kev_columns(rec: Column) -> list[Column]:
    """Known-exploited listing date and reference: each field's last non-empty value."""
    kevs = F.transform(
        F.filter(_adp_metrics(rec), lambda m: m.getField("kev").isNotNull()),
        lambda m: m.getField("kev"))
    out = []
    for name, field in (("kev_date_added", "dateAdded"), ("kev_reference", "reference")):
        vals = F.filter(F.transform(kevs, _field(field)), _nonempty)
        out.append(F.try_element_at(vals, F.lit(-1)).alias(name))
    return out


def vendor_pairs(rec: Column) -> Column:
    """Distinct (vendor, product) pairs in document order; an entry counts when
    either side is a non-empty string. Pairs compare exactly (NULL is not '')."""
    entries = F.flatten(F.transform(rec.getField("containers"), lambda c: c.getField("affected")))
    kept = F.filter(entries, lambda e: _is_text(e.getField("vendor")) | _is_text(e.getField("product")))
    return F.array_distinct(F.transform(kept, lambda e: F.struct(
        vget(e.getField("vendor"), "$", "string").alias("vendor"),
        vget(e.getField("product"), "$", "string").alias("product"))))


def weakness_entries(rec: Column) -> Column:
    """Weakness entries with a non-empty ``cweId`` in document order, first per id kept."""
    entries = F.flatten(F.transform(
        rec.getField("containers"),
        lambda c: F.flatten(F.transform(c.getField("problemTypes"),
                                        lambda p: _arr(p.getField("descriptions"))))))
    kept = F.transform(F.filter(entries, lambda d: _is_text(d.getField("cweId"))),
                       lambda d: F.struct(vget(d.getField("cweId"), "$", "string").alias("cwe_id"),
                                          d.getField("description").alias("description")))
    ids = F.transform(kept, lambda d: d.getField("cwe_id"))
    return F.filter(kept, lambda d, i: F.array_position(ids, d.getField("cwe_id")) == i + 1)


def cvss_entries(rec: Column) -> Column:
    """Every non-empty score block in document order, each metrics entry giving
    its 4.0, 3.1, 3.0 and 2.0 blocks in that order. Duplicates are kept."""
    def blocks(c: Column) -> Column:
        per_metric = F.transform(c.getField("metrics"), lambda m: F.array(
            *[F.struct(F.lit(k).alias("key"), m.getField(k).alias("b")) for k in CVSS_KEYS]))
        nonempty = F.filter(F.flatten(per_metric), lambda x: F.coalesce(F.size(x.getField("b")) > 0, F.lit(False)))
        return F.transform(nonempty, lambda x: F.struct(
            c.getField("source").alias("source"),
            x.getField("b").getItem("version").alias("version"),
            x.getField("b").getItem("vectorString").alias("vector"),
            _number(x.getField("b").getItem("baseScore")).alias("base_score"),
            x.getField("b").getItem("baseSeverity").alias("base_severity"),
        ))
    return F.flatten(F.transform(rec.getField("containers"), blocks))


def _number(text: Column) -> Column:
    """Decimal text as a double; NULL for anything else, such as NaN or a type suffix."""
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))


def version_rank(version: Column) -> Column:
    """Primary-score preference by the block's version text: 4.0, 3.1, 3.0, 2.0, then anything else."""
    return (F.when(version == "4.0", 4).when(version == "3.1", 3)
            .when(version == "3.0", 2).when(version == "2.0", 1).otherwise(0))


def mark_primary(entries: Column) -> Column:
    """Score entries with ``pos`` and ``is_primary``: best version rank, then CNA
    over ADP, then the lowest position. The score's size never matters."""
    keyed = F.transform(entries, lambda e, i: F.struct(
        (-version_rank(e.getField("version"))).alias("r"),
        F.when(e.getField("source") == "cna", 0).otherwise(1).alias("s"),
        i.alias("pos")))
    best = F.array_min(keyed).getField("pos")
    return F.transform(entries, lambda e, i: F.struct(
        i.alias("pos"), e.getField("source").alias("source"), e.getField("version").alias("version"),
        e.getField("vector").alias("vector"), e.getField("base_score").alias("base_score"),
        e.getField("base_severity").alias("base_severity"), (i == best).alias("is_primary")))


# --------------------------------------------------------------------------
# Table-shaped results
# --------------------------------------------------------------------------

# What a snapshot row says about the record itself.
SNAPSHOT_FIELDS = ["state", "date_reserved", "date_published", "date_updated", "exploitation", "automatable",
                   "technical_impact", "ssvc_timestamp", "kev_date_added", "kev_reference", "raw_file_path"]


def snapshot_columns(rec: Column, path: Column) -> list[Column]:
    """The columns SNAPSHOT_FIELDS of a typed record and its path."""
    dates = [rec.getField(c).alias(c) for c in ("state", "date_reserved", "date_published", "date_updated")]
    return [*dates, *ssvc_columns(rec), *kev_columns(rec), path.alias("raw_file_path")]


def snapshot_rows(records: DataFrame, sha: Column | str | None, now) -> DataFrame:
    """The current-state snapshot row per winning record (see ``winning_records``)."""
    sha_col = sha if isinstance(sha, Column) else F.lit(sha).cast("string")
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    return records.select("cve_id", *snapshot_columns(F.col("rec"), F.col("path")),
                          sha_col.alias("last_seen_sha"), now_col.alias("updated_at"))


def record_snapshot(files: DataFrame, sha=None, now=None) -> DataFrame:
    """One current-state row per record of a record tree."""
    return snapshot_rows(winning_records(files), sha, now)


def ssvc_decisions(records: DataFrame) -> DataFrame:
    return records.select("cve_id", *ssvc_columns(F.col("rec")))


def kev_listings(records: DataFrame) -> DataFrame:
    return records.select("cve_id", *kev_columns(F.col("rec")))


def vendor_products(records: DataFrame) -> DataFrame:
    """(cve_id, pos, vendor, product) rows; records without pairs give none."""
    return (records.select("cve_id", F.posexplode(vendor_pairs(F.col("rec"))).alias("pos", "p"))
            .select("cve_id", F.col("pos").cast("int"), "p.vendor", "p.product"))


def weaknesses(records: DataFrame) -> DataFrame:
    """(cve_id, pos, cwe_id, description) rows, first entry per weakness id."""
    return (records.select("cve_id", F.posexplode(weakness_entries(F.col("rec"))).alias("pos", "w"))
            .select("cve_id", F.col("pos").cast("int"), "w.cwe_id", "w.description"))


def cvss_metrics(records: DataFrame) -> DataFrame:
    """(cve_id, pos, source, version, vector, base_score, base_severity), one row per block."""
    return (records.select("cve_id", F.posexplode(cvss_entries(F.col("rec"))).alias("pos", "c"))
            .select("cve_id", F.col("pos").cast("int"), "c.source", "c.version", "c.vector",
                    "c.base_score", "c.base_severity"))


def primary_cvss(records: DataFrame) -> DataFrame:
    """Every score row plus ``is_primary``, true for exactly one row per record with scores."""
    return (records.select("cve_id", F.explode(mark_primary(cvss_entries(F.col("rec")))).alias("c"))
            .select("cve_id", F.col("c.pos").cast("int").alias("pos"), "c.source", "c.version",
                    "c.vector", "c.base_score", "c.base_severity", "c.is_primary"))


def exploitation_observations(resolved: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per revision, the first Exploitation option among the ADP SSVC blocks.

    Input: ``resolve_record_ids`` rows. Only ADP containers are read, in
    order, then their SSVC metrics entries and options in order. The value is
    that of the first option having the key, with its block's timestamp; a
    revision with no such option, or whose first one is null, gives no row.
    The observed date is the commit time. Columns named in ``keep`` are passed on.
    """
    doc = F.col("doc")
    adp = _arr(vget(doc, "$.containers.adp", "array<variant>"))
    metrics = F.flatten(F.transform(adp, lambda a: _arr(vget(a, "$.metrics", "array<variant>"))))
    blocks = F.transform(
        F.filter(metrics, lambda m: F.coalesce(vget(m, "$.other.type", "string") == "ssvc", F.lit(False))),
        lambda m: vget(m, "$.other.content", _SSVC_TYPE))
    tagged = F.flatten(F.transform(blocks, lambda b: F.transform(
        _arr(b.getField("options")),
        lambda o: F.struct(o.alias("o"), b.getField("timestamp").alias("ts")))))
    first = F.get(F.filter(tagged, lambda t: F.map_contains_key(t.getField("o"), F.lit("Exploitation"))), 0)
    obs = resolved.select(
        "cve_id", "seq", "path", "commit_sha", F.col("commit_ts").alias("observed_date"),
        *keep, F.explode(F.array(first)).alias("first"))
    return (obs.select("cve_id", "seq", "path", "commit_sha", "observed_date",
                       F.col("first.o").getItem("Exploitation").alias("value"),
                       F.col("first.ts").alias("ssvc_timestamp"), *keep)
            .filter(F.col("value").isNotNull()))

"""Explicit schemas for every table the library reads or writes.

Inputs are read with these schemas instead of inferring them, so a column
that changes type upstream fails loudly instead of silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The revision log: one row per file changed by a commit, commits numbered by
# their position in the first-parent history. NULL content is a deletion.
REVISIONS = _struct(
    ("seq", L), ("commit_sha", S), ("commit_ts", TS), ("path", S), ("content", S)
)

# The repository tree at one commit: one row per file.
RECORD_FILES = _struct(("path", S), ("content", S))

# A published export as lines: the line number, the shard it came from, the text.
EXPORT_LINES = _struct(("line_no", L), ("shard", I), ("line", S))

# The append-only exploitation status change log.
EXPLOITATION_HISTORY = _struct(
    ("cve_id", S), ("seq", L), ("value", S), ("previous_value", S),
    ("observed_date", TS), ("ssvc_timestamp", S), ("commit_sha", S),
)

# Columns a snapshot of the record tree provides for the record table.
SNAPSHOT_COLUMNS = [
    "state", "date_reserved", "date_published", "date_updated",
    "exploitation", "automatable", "technical_impact", "ssvc_timestamp",
    "kev_date_added", "kev_reference", "raw_file_path", "last_seen_sha", "updated_at",
]

# The five primary score columns copied from the child score table.
PRIMARY_CVSS_COLUMNS = ["cvss_vector", "cvss_score", "cvss_severity", "cvss_version", "cvss_source"]

# The seven lifecycle columns derived from the change log.
LIFECYCLE_COLUMNS = [
    "first_none_date", "first_poc_date", "first_active_date", "exploitation_left_censored",
    "days_none_to_active", "days_poc_to_active", "days_publish_to_active",
]

# The current-state record table, at the current schema version.
RECORD_TABLE = _struct(
    ("cve_id", S), ("state", S), ("date_reserved", S), ("date_published", S),
    ("date_updated", S), ("cvss_vector", S), ("cvss_score", D), ("cvss_severity", S),
    ("cvss_version", S), ("cvss_source", S), ("exploitation", S), ("automatable", S),
    ("technical_impact", S), ("ssvc_timestamp", S), ("kev_date_added", S),
    ("kev_reference", S), ("first_none_date", TS), ("first_poc_date", TS),
    ("first_active_date", TS), ("exploitation_left_censored", B),
    ("days_none_to_active", I), ("days_poc_to_active", I), ("days_publish_to_active", I),
    ("raw_file_path", S), ("last_seen_sha", S), ("updated_at", TS),
)
RECORD_COLUMNS = RECORD_TABLE.fieldNames()

# The record table as schema version 1 wrote it, before days_publish_to_active.
RECORD_TABLE_V1 = T.StructType([f for f in RECORD_TABLE.fields if f.name != "days_publish_to_active"])

SCHEMA_VERSION = 2

# Child tables of the record table; pos keeps document order.
# One row per record file of a tree: the SHA-256 (hex) of its content.
TREE_FINGERPRINTS = _struct(("path", S), ("fingerprint", S))

VENDOR_PRODUCTS = _struct(("cve_id", S), ("pos", I), ("vendor", S), ("product", S))
WEAKNESSES = _struct(("cve_id", S), ("pos", I), ("cwe_id", S), ("description", S))
CVSS_ROWS = _struct(
    ("cve_id", S), ("pos", I), ("source", S), ("version", S), ("vector", S),
    ("base_score", D), ("base_severity", S), ("is_primary", B),
)

# The run record: key/value pairs, the cursor among them.
RUN_META = _struct(("key", S), ("value", S))

CVSS_ITEM = _struct(
    ("source", S), ("version", S), ("vector", S), ("base_score", D), ("base_severity", S)
)

# One denormalised export row per record.
CATALOG = _struct(
    ("cve_id", S), ("state", S), ("date_reserved", S), ("date_published", S),
    ("date_updated", S), ("cvss_vector", S), ("cvss_score", D), ("cvss_severity", S),
    ("cvss_version", S), ("cvss_source", S), ("cvss_all", T.ArrayType(CVSS_ITEM)),
    ("exploitation", S), ("automatable", S), ("technical_impact", S),
    ("vendor", S), ("product", S), ("vendor_product", T.ArrayType(S)),
    ("cwe", S), ("cwe_ids", T.ArrayType(S)), ("kev_date_added", S), ("kev_reference", S),
    ("first_none_date", S), ("first_poc_date", S), ("first_active_date", S),
    ("exploitation_left_censored", B), ("days_none_to_active", I),
    ("days_poc_to_active", I), ("days_publish_to_active", I), ("raw_file_path", S),
)
CATALOG_COLUMNS = CATALOG.fieldNames()

MANIFEST = _struct(("generated_at", S), ("cve_count", L), ("shard_count", I))

# Stored tables by name, as the library writes and reads them.
STORED = {
    "revisions": REVISIONS,
    "record_files": RECORD_FILES,
    "export_lines": EXPORT_LINES,
    "exploitation_log": EXPLOITATION_HISTORY,
    "exploitation_history": EXPLOITATION_HISTORY,
    "cve_store": None,  # read with whatever version it was written at, then evolved
    "cve": RECORD_TABLE,
    "product_store": VENDOR_PRODUCTS,
    "cve_vendor_product": VENDOR_PRODUCTS,
    "cve_cwe": WEAKNESSES,
    "cve_cvss": CVSS_ROWS,
    "run_meta": RUN_META,
}

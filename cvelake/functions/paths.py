"""Record file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A record file: a four-digit year folder, one bucket folder, then
# CVE-<four digits>-<digits>.json, anchored at both ends and case-sensitive.
RECORD_PATH_PATTERN = r"^[0-9]{4}/[^/]+/CVE-[0-9]{4}-[0-9]+\.json\z"

# The record id inside a path; the first match is taken.
PATH_ID_PATTERN = r"(CVE-[0-9]{4}-[0-9]+)"


def is_record_path(path: Column) -> Column:
    """True when the path has the record file shape."""
    return F.coalesce(path.rlike(RECORD_PATH_PATTERN), F.lit(False))


def id_from_path(path: Column) -> Column:
    """The CVE id written in the path, or NULL when there is none."""
    return F.nullif(F.regexp_extract(path, PATH_ID_PATTERN, 1), F.lit(""))

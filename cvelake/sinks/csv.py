"""CSV extracts of search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.functions.ranking import with_rank

# Header text and source column of each CSV column, in order; values are raw.
CSV_COLUMNS = [
    ("CVE ID", "cve_id"), ("Date Published", "date_published"), ("Active Since", "first_active_date"),
    ("Days", "days_publish_to_active"), ("Exploitation", "exploitation"), ("Automatable", "automatable"),
    ("Technical Impact", "technical_impact"), ("CVSS Score", "cvss_score"), ("AV", "cvss_av"),
    ("AC", "cvss_ac"), ("AT", "cvss_at"), ("PR", "cvss_pr"), ("UI", "cvss_ui"), ("Vendor", "vendor"),
    ("Product", "product"), ("CWE", "cwe"), ("Last Updated", "date_updated"),
]


CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(result: DataFrame, path: str, order=None) -> None:
    """Write all rows of ``result`` in ``order`` as CSV files under ``path``, each with
    the titles. The files' names follow the order."""
    rows = result if order is None else result.orderBy(*order)
    out = rows.select(*[F.col(src).cast("string").alias(h) for h, src in CSV_COLUMNS])
    out.write.options(**CSV_OPTIONS).option("quoteAll", "true").csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of such an extract, as text under the catalog's column names, with their
    ``rank`` in it; empty is NULL."""
    titles = ", ".join(f"`{title}` string" for title, _ in CSV_COLUMNS)
    rows = spark.read.schema(titles).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    # A file is read from top to bottom by one task, and the files' names follow the order.
    named = rows.select(*[F.nullif(F.col(title), F.lit("")).alias(name) for title, name in CSV_COLUMNS],
                        F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("line"))
    return with_rank(named, [F.col("file"), F.col("line")], columns=[name for _, name in CSV_COLUMNS])

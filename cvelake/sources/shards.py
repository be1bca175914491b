"""Reading a published export: JSON Lines shards of the catalog."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.functions.json_docs import unwrap_object, vget, wrapped_parse
from cvelake.schemas import CATALOG, MANIFEST
from cvelake.session import spread_for_parsing

SHARD_FILE = "cves-{}.jsonl"
MANIFEST_FILE = "meta.json"


def parse_export_lines(lines: DataFrame, shard_count: int = 12, keep: tuple[str, ...] = ()) -> DataFrame:
    """Catalog rows from export lines (``line_no``, ``shard``, ``line``).

    Shards ``0 .. shard_count-1`` are read; blank lines are skipped; every
    other line must be one JSON object, and a single bad line fails the whole
    load (``raise_error`` inside the plan) rather than returning partial data.
    Absent fields are NULL, unknown fields are ignored, strings stay as written.
    Columns of ``lines`` named in ``keep`` come first.
    """
    kept = lines.filter((F.col("shard") >= 0) & (F.col("shard") < shard_count)
                        & ~F.coalesce(F.col("line").rlike(r"^\s*$"), F.lit(True)))
    kept = spread_for_parsing(kept, ["line_no"])
    # One parse per line: each step is materialised behind a one-element generator.
    carried = list(dict.fromkeys(["line_no", *keep]))
    step = kept.select(*carried, F.explode(F.array(wrapped_parse(F.col("line")))).alias("_w"))
    checked = step.select(*carried, F.explode(F.array(unwrap_object(F.col("_w")))).alias("doc"))
    # In a filter the check also runs when no column is read, as for a count.
    checked = checked.filter(
        F.when(F.col("doc").isNull(), F.raise_error(F.concat(
            F.lit("malformed export line "), F.col("line_no").cast("string"))).cast("boolean"))
        .otherwise(F.lit(True)))
    return checked.select(*keep, *[vget(F.col("doc"), f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
                            for f in CATALOG.fields])


def read_shards(spark: SparkSession, directory: str) -> DataFrame:
    """The catalog of an export folder: the manifest's ``shard_count`` shard files."""
    manifest = (spark.read.schema(MANIFEST).option("mode", "FAILFAST")
                .json(f"{directory.rstrip('/')}/{MANIFEST_FILE}").collect())
    if len(manifest) != 1:
        raise ValueError("the manifest must hold exactly one object")
    n = manifest[0]["shard_count"]
    paths = [f"{directory.rstrip('/')}/{SHARD_FILE.format(i)}" for i in range(n)]
    text = spark.read.text(paths).select(
        F.lit(0).cast("long").alias("line_no"), F.lit(0).alias("shard"), F.col("value").alias("line"))
    return parse_export_lines(text, shard_count=n)


def manifest_json(row: dict) -> str:
    return json.dumps(row, ensure_ascii=False, separators=(",", ":"))

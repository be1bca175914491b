"""Small file-system helpers for sinks that need fixed file names.

Spark writers name their part files themselves; sinks that promise names
such as ``cves-3.jsonl`` write to a staging folder they create and then
move the single part file into place through the Hadoop file system API.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def part_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files Spark wrote into ``folder`` (hidden and marker files skipped)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return sorted(out)


def data_files(spark: SparkSession, folder: str) -> set[str]:
    """Data files anywhere under ``folder`` (hidden and marker files skipped)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return set()
    out = set()
    it = fs.listFiles(p, True)
    while it.hasNext():
        path = it.next().getPath()
        if not path.getName().startswith(("_", ".")):
            out.add(path.toString())
    return out


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    fs, p = _fs(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file to ``dst`` in one step, in place of the one that may be there."""
    jvm = spark.sparkContext._jvm
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    kind = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(kind, 1)
    overwrite[0] = kind.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.makeQualified(s).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(s), fs.makeQualified(d), overwrite)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text`` (UTF-8); fails if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """``path`` with ``text``, in place of the file that may be there. Readers see either."""
    folder, name = path.rsplit("/", 1)
    new = f"{folder}/_{name}-{uuid.uuid4().hex}"
    write_text(spark, new, text)
    replace(spark, new, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)

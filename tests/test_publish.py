"""The publishing job rewrites only what changed and ends where a fresh build would."""

import pytest
from cvelake.plans.backfill import backfill
from cvelake.plans.incremental import incremental_update
from cvelake.plans.store import TableStore
from cvelake.session import new_work_dir
from cvelake.sinks import files
from cvelake.sources.shards import read_shards
from tests.made_up import history, record

NOW = "2026-01-01T00:00:00+00:00"
IDS = [f"CVE-2024-{n}" for n in range(1000, 1040)]


def shard_files(spark, folder):
    """Text and time of each file of an export."""
    out = {}
    for name in files.names(spark, folder):
        fs, path = files._fs(spark, f"{folder}/{name}")
        out[name] = (files.read_text(spark, f"{folder}/{name}"), fs.getFileStatus(path).getModificationTime())
    return out


def texts(exported):
    return {name: text for name, (text, _) in exported.items()}


@pytest.fixture(scope="module")
def log(spark):
    """Forty records; then one changes, one is new, and one changes and is set back."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    new = "CVE-2024-2000"
    return history(spark, [
        {i: record(i, "none", 5.0) for i in IDS},
        {IDS[3]: record(IDS[3], "active", 9.1), new: record(new, "poc"), IDS[5]: record(IDS[5], "none", 7.0)},
        {IDS[5]: record(IDS[5], "none", 5.0), "README.md": "text"},
    ])


def test_history_parts_are_joined(spark, log, monkeypatch):
    monkeypatch.setattr("cvelake.plans.store.HISTORY_PARTS", 1)
    store = TableStore(spark, new_work_dir(spark, "t-parts"))
    backfill(log, store, 1, NOW)
    last = incremental_update(log, store.latest(), store, now=NOW)
    assert len(store.latest().history_runs) == 1
    assert last.history.count() == store.latest().history.count() == 42

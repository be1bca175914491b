"""Streams over landed commits: any split, restart or order of files gives the same rows."""

import os

import pandas as pd
from cvelake.sinks import files
from cvelake.streaming.transitions import ALERT_SCHEMA, stream_active_alerts, walk_changes
from tests.conftest import collect
from tests.made_up import history

A, B, C = "CVE-2024-1000", "CVE-2024-1001", "CVE-2024-1002"


class State:
    """Stands for a stream's state of one key."""
    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_records_of_a_bucket_are_walked_together():
    def walk(*rows):
        batches = [pd.DataFrame([row], columns=["cve_id", "seq", "path", "value"]) for row in rows]
        return [tuple(r) for out in walk_changes((0,), iter(batches), state)
                for r in out[["cve_id", "seq", "value", "previous_value"]].to_numpy()]

    state = State()
    assert walk((B, 2, "b", "active"), (A, 3, "a", "poc"), (A, 1, "a", "none"), (A, 1, "a", "none")) == [
        (A, 1, "none", None), (A, 3, "poc", "none"), (B, 2, "active", None)]
    # A's commits up to the third are replays, B's third one isn't.
    assert walk((A, 3, "a", "none"), (B, 3, "b", "none"), (A, 4, "a", "poc"), (C, 1, "c", "poc")) == [
        (B, 3, "none", "active"), (C, 1, "poc", None)]
    assert walk((A, 4, "a", "none"), (B, 1, "b", "poc")) == []

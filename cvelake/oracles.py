"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of the same name
straight from the stored tables, registered as views under their table
names. The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files("cvelake").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    folder = resources.files("cvelake").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}

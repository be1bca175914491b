"""Small record histories made up for the tests."""

import datetime as dt
import json

from cvelake.schemas import REVISIONS


def path_of(cve_id: str) -> str:
    year, number = cve_id.split("-")[1:]
    return f"{year}/{number[:-3]}xxx/{cve_id}.json"


def record(cve_id: str, exploitation: str | None = None, score: float | None = None, product: str = "thing",
           published: str = "2024-01-10T00:00:00Z", kev: str | None = None) -> str:
    """A record document with the parts that the tables are made of."""
    metrics = []
    if exploitation:
        metrics.append({"other": {"type": "ssvc", "content": {
            "timestamp": "2024-02-01T00:00:00Z", "options": [{"Exploitation": exploitation}]}}})
    if kev:
        metrics.append({"other": {"type": "kev", "content": {"dateAdded": kev}}})
    cna = {"affected": [{"vendor": "maker", "product": product}]}
    if score is not None:
        cna["metrics"] = [{"cvssV3_1": {"version": "3.1", "baseScore": score, "baseSeverity": "HIGH"}}]
    return json.dumps({"cveMetadata": {"cveId": cve_id, "state": "PUBLISHED", "datePublished": published},
                       "containers": {"cna": cna, "adp": [{"metrics": metrics}]}})


def history(spark, commits: list[dict[str, str | None]]):
    """A revision log: for each commit its files, by path, and None for a deleted one. A
    record's id may stand for its path."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(seq, f"{seq:040x}", start + dt.timedelta(days=seq), path_of(name) if name.startswith("CVE") else name, text)
            for seq, files in enumerate(commits, 1) for name, text in files.items()]
    return spark.createDataFrame(rows, REVISIONS)

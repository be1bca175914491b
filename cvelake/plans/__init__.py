"""Jobs composed from the operators: backfill, incremental update, re-ingest,
time travel, audits and the canned reports."""

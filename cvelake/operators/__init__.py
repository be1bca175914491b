"""DataFrame-to-DataFrame operators: normalisation, history, lifecycle,
merges, the catalog and search."""

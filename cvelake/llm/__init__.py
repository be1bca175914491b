"""Preparing text corpora for training language models: extraction, cleaning,
deduplication, scanning and tokenising, each as a Spark job."""

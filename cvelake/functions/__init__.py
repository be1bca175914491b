"""Column expressions shared by the operators: paths, JSON documents, dates,
shard hashing, score vectors and distributed ranking."""

"""Generic DataFrame operators: per-group winners, quality checks, type 1
upserts with surrogate keys, and connected components."""

"""DataFrame operators: each takes and returns DataFrames and runs in batch or on streams."""

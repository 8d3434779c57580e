"""DataFrame operators: cleaning, relational steps, ordering, windows, profiling, features,
models and constrained selection. Each takes and returns DataFrames and never collects rows."""

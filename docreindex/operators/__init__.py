"""DataFrame-level operators: each takes and returns a DataFrame."""

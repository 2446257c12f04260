"""Column expressions: time buckets, operation keys, layout keys, states."""

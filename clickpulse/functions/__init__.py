"""Column expressions: time buckets, address packing, centre scores, rounding."""

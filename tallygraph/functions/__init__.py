"""Column expressions: conversions, parsing and aggregates."""

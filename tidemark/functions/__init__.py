"""Column expressions: line parsers, UTC time buckets and report text."""

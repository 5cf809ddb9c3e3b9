"""Column expressions: exact money arithmetic, calendar buckets and business rules."""

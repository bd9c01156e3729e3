"""Column expressions built from native Spark functions and independent of the session time zone."""

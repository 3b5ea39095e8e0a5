"""Column expressions composed of Spark's built-in functions, and conversion helpers for Arrow batches."""

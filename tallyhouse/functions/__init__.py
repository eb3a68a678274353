"""Column expressions using Spark's built-in functions. Parsers return null for malformed input instead of raising."""

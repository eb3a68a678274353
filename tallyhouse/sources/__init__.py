"""Data I/O: explicit schemas, line parsers, run directories and versioned tables."""

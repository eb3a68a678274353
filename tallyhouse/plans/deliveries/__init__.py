"""Ingestion of mixed file deliveries: file routing, field count validation and rollups of upstream totals."""

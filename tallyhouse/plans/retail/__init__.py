"""Retail order lines: aggregations, rankings, market basket analysis and store file ingestion."""

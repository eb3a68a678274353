"""Pipelines for pipe-delimited customer and order files."""

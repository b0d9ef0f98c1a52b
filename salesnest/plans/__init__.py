"""Execution helpers: size estimation, lineage truncation and concurrent writes."""

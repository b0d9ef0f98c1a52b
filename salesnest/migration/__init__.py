"""Migrate flat tables to document collections by full load, monthly batch or incremental change."""

"""Pre-migration data quality checks and post-migration reconciliation against expected changes."""

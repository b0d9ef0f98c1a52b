"""Sales analytics: receivables, crosstabs, market basket analysis, team rollups and margins."""

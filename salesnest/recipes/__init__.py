"""Short example queries, each showing the equivalent of one SQL clause or pipeline stage.

Use them as starting points for porting your own queries. Each takes a SparkSession and a folder
of Parquet tables; the README lists them by the construct they replace.
"""

"""Structured Streaming jobs that incrementally update collections and reports.

No job drops late rows, and results are independent of micro-batch boundaries, input order and
restarts.
"""

"""Structured Streaming jobs that update tables as responses and positions arrive.

Spark may replay a micro-batch after a failure. Every job here is idempotent, so no rows are lost or
duplicated regardless of when the failure occurs.
"""

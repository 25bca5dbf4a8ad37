"""Batch jobs that maintain the stored tables. Each is safe to rerun after an interruption at any point."""

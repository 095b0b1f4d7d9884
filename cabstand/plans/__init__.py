"""Batch jobs that modify stored tables. Each is safe to rerun after an interruption."""

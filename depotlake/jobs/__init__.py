"""Batch jobs that modify a lake: loads, merges and maintenance."""

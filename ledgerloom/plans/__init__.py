"""Batch jobs that read from input paths and persist their results to a table store."""

"""Batch jobs that read from a warehouse, apply operators and write the results."""

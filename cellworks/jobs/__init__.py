"""Batch jobs that read from and write to storage. Jobs return on success and raise on failure."""

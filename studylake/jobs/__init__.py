"""Batch jobs that write tables. Each job is safe to rerun or restart."""

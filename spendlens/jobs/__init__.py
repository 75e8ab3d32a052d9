"""File-based batch jobs that are safe to interrupt and rerun."""

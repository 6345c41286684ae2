"""Batch jobs that write persistent tables and files. Each is safe to interrupt and rerun."""

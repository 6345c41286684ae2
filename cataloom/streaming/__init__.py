"""Structured Streaming jobs for file deliveries and document requests.

These jobs use no watermarks because late data must never be dropped. Their results are independent
of micro-batch boundaries, read order and restarts.
"""

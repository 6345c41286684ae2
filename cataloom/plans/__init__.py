"""Distributed execution utilities: size checks, skew handling, staging and concurrent jobs."""

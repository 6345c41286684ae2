"""Column functions for sorting, strict integer parsing, UTC dates, and XML and JSON strings."""

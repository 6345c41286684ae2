"""Readers and writers for catalog tables, download folders, delimited files and keyed tables."""

"""Models trained on the catalog to help editors fill in missing data."""

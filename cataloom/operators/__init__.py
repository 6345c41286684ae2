"""DataFrame-to-DataFrame transformations. Nothing in this package writes a persistent table."""

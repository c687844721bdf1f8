"""DataFrame transformations that turn the raw feeds into a single enriched store table."""

"""The SCD Type 2 store dimension: versioning, maintenance and point-in-time queries."""

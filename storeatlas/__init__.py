"""Store master data on Spark: builds a validated, versioned store dimension from two feeds."""

__version__ = "0.1.0"

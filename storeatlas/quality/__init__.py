"""Data quality checks that gate a release, and reports that monitor the data between releases."""

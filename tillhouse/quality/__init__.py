"""Data quality checks and profiling for source data."""

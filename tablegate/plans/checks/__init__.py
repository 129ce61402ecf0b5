"""Data quality checks and profiling."""

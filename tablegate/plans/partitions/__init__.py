"""Table and partition checks."""

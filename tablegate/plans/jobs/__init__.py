"""Remote job outcomes."""

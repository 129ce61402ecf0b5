"""Object store queries."""

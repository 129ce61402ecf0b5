"""Loading, auditing and publishing tables."""

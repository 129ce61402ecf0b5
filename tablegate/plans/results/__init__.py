"""Results passed between tasks and queries."""

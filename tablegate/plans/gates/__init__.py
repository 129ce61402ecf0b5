"""Readiness checks for waiting runs."""

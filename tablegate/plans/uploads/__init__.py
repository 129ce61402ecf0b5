"""Upload sessionization, change detection and completion checks."""

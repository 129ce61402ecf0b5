"""Data sources and sinks: folders, delimited text, catalog tables and SQL scripts."""

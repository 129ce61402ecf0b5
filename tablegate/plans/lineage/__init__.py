"""Warehouse table lineage."""

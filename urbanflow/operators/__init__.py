"""Reusable DataFrame operators: versions, numbering, statistics, windows, geometry."""

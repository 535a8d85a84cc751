"""Readers and writers for the mobility tables."""

"""Incremental jobs: batch upserts and Structured Streaming pipelines."""

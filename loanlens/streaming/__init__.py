"""Incremental merges of newly arriving register batches."""

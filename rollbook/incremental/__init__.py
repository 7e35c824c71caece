"""Batch jobs that update stored tables incrementally instead of rebuilding them."""

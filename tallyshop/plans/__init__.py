"""Batch jobs that recompute, refresh and compact stored tables."""

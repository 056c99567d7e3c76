"""Batch jobs that transform landed inputs into stored tables."""

"""Batch jobs: the daily run, its individual steps, and table maintenance."""

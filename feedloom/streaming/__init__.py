"""Structured Streaming jobs: the loader, change data capture and live monitors."""

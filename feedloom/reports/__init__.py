"""Read-only reports on feeds, cursors, topics and articles."""

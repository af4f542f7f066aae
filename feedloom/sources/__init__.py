"""Data sources and sinks: the web, topics, file-based tables and databases."""

"""Data sources and sinks: stored tables, text files, databases and HTTP services."""

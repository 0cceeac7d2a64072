"""Data sources and sinks: files, stored tables, the message broker and databases."""

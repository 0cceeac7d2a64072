"""Structured Streaming services that keep the stored tables up to date."""

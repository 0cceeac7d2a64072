"""Declarative data quality checks and their result history."""

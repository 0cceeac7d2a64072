"""Transformations shared by batch jobs, streams and reports. None of them write data."""

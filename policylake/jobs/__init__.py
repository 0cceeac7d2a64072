"""Batch jobs that load, publish and repair warehouse tables and optimize their layout."""

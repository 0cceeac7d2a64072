"""Baseline models for conversion propensity, premium estimation and load forecasting."""

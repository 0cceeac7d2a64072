"""Event and order analytics for an online insurance shop, on Spark."""

__version__ = "0.1.0"

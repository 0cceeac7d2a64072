"""Column expressions for timestamps, monetary amounts, JSON messages and CSV lines."""

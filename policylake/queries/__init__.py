"""Ready-to-run entry points. Each takes a SparkSession and a data directory."""

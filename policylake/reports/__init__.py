"""Read-only reports on revenue, customers, orders and ingestion health."""

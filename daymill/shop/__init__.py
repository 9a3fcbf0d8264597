"""E-commerce event pipelines: export ingestion, incremental daily aggregates, reports and models."""

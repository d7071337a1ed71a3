"""Schemas, readers, CSV ingestion, sinks and merges."""

"""Structured Streaming ingestion of exports as they land."""

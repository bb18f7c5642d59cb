"""Structured Streaming ingestion of landing files with the daily rules."""

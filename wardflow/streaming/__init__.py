"""Structured Streaming forms of the ingest, silver, history and hourly layers."""

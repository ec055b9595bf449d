"""Structured Streaming jobs that ingest the topics and keep live tables up to date."""

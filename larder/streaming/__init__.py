"""Structured Streaming jobs: resumable ingestion and continuously maintained aggregates."""

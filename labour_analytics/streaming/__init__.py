"""Structured Streaming jobs: continuous, restartable delivery ingestion."""

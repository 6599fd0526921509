"""Structured Streaming jobs: continuous ingest, rollups, hot table and retraining."""

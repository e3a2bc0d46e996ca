"""Structured Streaming jobs: sinks, the ingest job, feeds and stateful analyses."""

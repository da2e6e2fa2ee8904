"""Structured Streaming jobs: ingest, trade store, arrival log and the alert loop."""

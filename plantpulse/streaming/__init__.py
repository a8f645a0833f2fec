"""Structured Streaming jobs: archive, anomalies, window metrics, console, totals and the service."""

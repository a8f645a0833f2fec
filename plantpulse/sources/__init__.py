"""Readers: stored tables, the broker feed (batch or stream) and the raw archive."""

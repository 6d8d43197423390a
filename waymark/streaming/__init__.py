"""Structured Streaming queries that keep tables up to date as feeds and requests arrive."""

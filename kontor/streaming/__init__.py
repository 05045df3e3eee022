"""Structured Streaming jobs: alert cooldown with restart-safe state, expiry change feed."""

"""Structured Streaming jobs: counters, account metrics, profile refresh, checkouts, rewards."""

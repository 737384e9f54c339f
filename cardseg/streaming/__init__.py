"""Structured Streaming jobs: scoring deliveries and rolling up the transaction feed."""

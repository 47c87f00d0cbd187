"""Structured Streaming jobs: the annual table kept current from a feed of
weekly exports, and monitors of that feed."""

"""Structured Streaming jobs: incremental header catalogue, running error statistics, read plans."""

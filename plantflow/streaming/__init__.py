"""Structured Streaming jobs over the production topic."""

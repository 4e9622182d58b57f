"""Structured Streaming jobs over the observation table and raw responses."""

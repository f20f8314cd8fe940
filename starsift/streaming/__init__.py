"""Structured Streaming jobs over the live review feed."""

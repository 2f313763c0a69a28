"""Structured Streaming jobs over the interaction bus."""

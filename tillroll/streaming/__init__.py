"""Structured Streaming jobs over the web shop's line feed."""

"""Structured Streaming jobs over landed responses and the article archive."""

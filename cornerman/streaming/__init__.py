"""Structured Streaming over landed pages."""

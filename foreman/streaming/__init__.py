"""Structured Streaming jobs over landed status-sample files."""

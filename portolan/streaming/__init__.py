"""Structured Streaming jobs that stage arrival files as they land."""

"""Structured Streaming jobs that keep the silver and gold layers up to date."""

"""Structured Streaming jobs that keep flight tables current as records land."""

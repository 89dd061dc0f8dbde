"""Structured Streaming versions of the typing, interval, state and report jobs."""

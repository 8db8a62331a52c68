"""Structured Streaming versions of the daily batch jobs."""

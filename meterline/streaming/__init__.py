"""Structured Streaming jobs: continuous billing and event-time bills."""

"""Structured Streaming jobs: staging, dedupe, dimension upkeep, lag monitoring and raw landing."""

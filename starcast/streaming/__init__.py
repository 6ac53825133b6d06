"""Structured Streaming jobs that incrementally update ratings, models and derived tables as events arrive."""

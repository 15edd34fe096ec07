"""Structured Streaming jobs that keep ratings, models and visit statistics up to date."""

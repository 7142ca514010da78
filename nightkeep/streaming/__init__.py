"""Structured Streaming jobs that update counters, streaks and listings between nightly runs."""

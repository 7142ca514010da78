"""Scoring models for product categories, streak lapses, reading preferences and bot detection."""

"""Descriptive statistics for ratings and duration measurements."""

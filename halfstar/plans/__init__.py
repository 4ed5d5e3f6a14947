"""Reusable DataFrame operations (joins, rankings, running aggregates) that handle key skew."""

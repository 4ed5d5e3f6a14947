"""Exact substring deduplication for long byte sequences repeated in a corpus."""

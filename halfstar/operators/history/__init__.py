"""Maintenance of the stored ratings: appending batches, deduplicating and applying a change feed."""

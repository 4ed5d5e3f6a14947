"""Prediction evaluation: hold-out error metrics, their breakdowns and uncertainty, and repeated train/test splits."""

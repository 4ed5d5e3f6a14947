"""Top-k recommendations from the baseline model, with and without popularity damping, and their evaluation metrics."""

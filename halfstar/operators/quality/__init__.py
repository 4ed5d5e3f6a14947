"""Data quality checks and audits to run on the inputs before fitting a model."""

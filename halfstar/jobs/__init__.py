"""End-to-end jobs from raw files to reports: read, validate, quarantine, compute and publish."""

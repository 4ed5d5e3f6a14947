"""Custom exceptions raised by the library."""


class DataCheckError(ValueError):
    """Raised when an input fails a data quality check that the caller chose to enforce."""

"""Detection of benchmark items that have leaked into training documents."""
